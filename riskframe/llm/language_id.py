"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur somewhere in
a sample of a language. Text in that language needs few phrases; the language that
needs the fewest wins.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from riskframe.llm.shared import corpus_table, free_name
from riskframe.llm.words import slices, text_bytes

# The automaton of a language is built from whole documents in hash order, cut at
# SAMPLE_BYTES in total; SAMPLE_DOCS documents are enough to fill that.
SAMPLE_DOCS, SAMPLE_BYTES = 200, 32_768
LANE = 256
UNKNOWN = "und"


# One class per byte: 0 for what is not part of a letter, then a-z, then the bytes of all
# other letters. PADDING fills up short texts.
CLASSES = np.zeros(256, dtype=np.uint8)
CLASSES[97:123] = np.arange(1, 27)
CLASSES[128:] = np.arange(27, 155)
PADDING = 155


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of a
    sequence; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for c in symbols:
        new = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if longest[q] == longest[p] + 1:
                link[new] = q
            else:
                twin = len(step)
                step.append(dict(step[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return step


def phrase_table(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A language's parsing table and the symbol of every byte class.

    ``table[state + symbol]`` is twice the next state's row, plus one where the phrase
    ends there and the symbol begins the next one. Padding leads to the start and ends
    nothing."""
    classes = CLASSES[np.frombuffer(text, dtype=np.uint8)]
    used = np.unique(np.append(classes, 0))
    # Classes that the sample lacks share a symbol that no phrase contains.
    width = len(used) + 2
    symbol = np.full(PADDING + 1, len(used), dtype=np.int32)
    symbol[used] = np.arange(len(used))
    symbol[PADDING] = width - 1
    step = suffix_automaton(symbol[classes].tolist())
    table = np.full((len(step), width), -1, dtype=np.int64)
    for state, moves in enumerate(step):
        table[state, list(moves)] = np.fromiter(moves.values(), dtype=np.int64, count=len(moves))
    table = np.where(table < 0, 2 * width * np.maximum(table[0], 0) + 1, 2 * width * table)
    table[:, width - 1] = 0
    return table.astype(np.int32).reshape(-1), symbol


def _learn(text: pa.Table) -> pa.Table:
    data, _ = text_bytes(pc.utf8_lower(text.sort_by([("rank", "ascending")]).column("text").combine_chunks()))
    model = pickle.dumps(phrase_table(data[:SAMPLE_BYTES].tobytes()))
    return pa.table({"lang": pa.array([text["lang"][0].as_py()], pa.string()), "model": pa.array([model], pa.binary())})


def learn_languages(labelled: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """One parsing table per language from ``(id, text, lang)``, each of at most
    ``SAMPLE_BYTES`` of text, whatever the size of the input."""
    taught = labelled.where("lang is not null and id is not null").select("id", "lang", F.xxhash64("id").alias("h"))
    # A first cut by hash leaves a few times SAMPLE_DOCS per language, however many there are.
    every = taught.groupBy("lang").agg(F.floor(F.count(F.lit(1)) / (4 * SAMPLE_DOCS) + 1).alias("every"))
    first = Window.partitionBy("lang").orderBy("h", "id")
    picked = (taught.join(F.broadcast(every), "lang").where(F.pmod("h", "every") == 0)
              .select("id", "lang", F.row_number().over(first).alias("rank")).where(F.col("rank") <= SAMPLE_DOCS))
    sample = labelled.select("id", "text").join(F.broadcast(picked), "id")
    rows = sample.groupBy("lang").applyInArrow(_learn, "lang string, model binary").collect()
    return {r["lang"]: pickle.loads(r["model"]) for r in sorted(rows, key=lambda r: r["lang"])}


def count_phrases(texts: pa.Array, models: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The number of phrases that each text needs in each language (a row per language).
    Texts are parsed side by side in lanes of ``LANE`` bytes; every lane begins a new phrase."""
    data, bounds = text_bytes(texts)
    lanes = -(-np.diff(bounds) // LANE)
    owner = np.repeat(np.arange(len(lanes)), lanes)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    filled = np.minimum(np.diff(bounds)[owner] - number * LANE, LANE)
    rows = np.full((len(owner), LANE), PADDING, dtype=np.uint8)
    rows[np.arange(LANE) < filled[:, None]] = CLASSES[data]
    columns = np.ascontiguousarray(rows.T)
    out = []
    for table, symbol in models:
        state = np.zeros(len(owner), dtype=np.int32)
        phrases = np.ones(len(owner), dtype=np.int32)
        for column in columns:
            state = table[state + symbol[column]]
            phrases += state & 1
            state >>= 1
        out.append(np.bincount(owner, phrases, minlength=len(lanes)).astype(np.int64))
    return np.array(out)


def _predict(models, text: str, letters: str, added: list[str]
             ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text, the language of fewest phrases and how clearly it leads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = list(models.value)
        for batch in slices(batches, text, 2 << 20):
            if not languages:
                kept, n = batch.drop_columns([letters]), batch.num_rows
                yield pa.record_batch([*kept.columns, pa.array([UNKNOWN] * n, pa.string()), pa.array([0.0] * n, pa.float64())],
                                      names=[*kept.schema.names, *added])
                continue
            counts = count_phrases(pc.utf8_lower(batch.column(text)), list(models.value.values()))
            best = counts.argmin(axis=0)
            least = counts.min(axis=0)
            others = np.where(np.arange(len(languages))[:, None] == best, np.iinfo(np.int64).max, counts).min(axis=0)
            known = batch.column(letters).to_numpy(zero_copy_only=False)
            lang = pa.array(np.where(known, np.array(languages, dtype=object)[best], UNKNOWN), pa.string())
            score = pa.array(np.where(known, 1.0 - least / np.maximum(others, 1), 0.0))
            kept = batch.drop_columns([letters])
            yield pa.record_batch([*kept.columns, lang, score], names=[*kept.schema.names, *added])

    return run


def language_models(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
                    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """What :func:`identify_language` learns from labelled texts, for use on several tables."""
    return learn_languages(labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                           F.col(lang_col).alias("lang")).where("text is not null"))


def language_pass(docs: DataFrame, models: dict[str, tuple[np.ndarray, np.ndarray]], text_col: str, added: list[str]
                  ) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]]:
    """A table and the function for its ``mapInArrow`` that yields ``docs`` with the language of each
    text and its score, named ``added``. Further work on the texts can follow in the same pass,
    without a second Python process per task."""
    letters = free_name(docs, "_letters")
    texts = docs.withColumn(letters, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    return texts, _predict(docs.sparkSession.sparkContext.broadcast(models), text_col, letters, added)


def identify_language(docs: DataFrame, labelled: DataFrame | dict[str, tuple[np.ndarray, np.ndarray]],
                      id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All rows and columns of ``docs`` with the language of each text, ``lang_pred``, and
    ``score`` (underscores follow if ``docs`` has columns of these names).

    The languages are those of ``labelled`` (or of :func:`language_models`), whose null labels, ids and texts teach
    nothing. ``score`` is 0 if the runner-up needs as few phrases as the winner and
    nears 1 the more it needs; of equal languages the first by name is named. Texts that
    are null or have no letter get ``und`` and 0, as all do while nothing is labelled.
    Whole texts are parsed, whatever their length.
    """
    models = labelled if isinstance(labelled, dict) else language_models(labelled, id_col, text_col, lang_col)
    lang, score = (free_name(docs, n) for n in ("lang_pred", "score"))
    if not models:
        return docs.withColumn(lang, F.lit(UNKNOWN)).withColumn(score, F.lit(0.0))
    texts, tell = language_pass(docs, models, text_col, [lang, score])
    schema = StructType([*docs.schema.fields, StructField(lang, StringType()), StructField(score, DoubleType())])
    return texts.mapInArrow(tell, schema)


def in_held_out_fold(id_col: str = "doc_id") -> Column:
    """The quarter of documents that is kept for measuring accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned outside the held-out fold."""
    docs = corpus_table(spark, tables_dir, "documents")
    found = identify_language(docs.select("doc_id", "text"), docs.where(~in_held_out_fold()))
    return found.select("doc_id", F.coalesce(in_held_out_fold(), F.lit(False)).alias("held_out"), "lang_pred", "score")
