"""Toxic texts, told by a small convolutional network over hashed word embeddings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from riskframe.llm.language_id import in_held_out_fold, language_models, language_pass
from riskframe.llm.shared import corpus_table, free_name, prefilter
from riskframe.llm.words import BREAKS, hash_spans, slices, word_spans

# Every labelled text teaches. Each epoch, tasks of about TEXTS_A_TASK texts start from the same
# network, and what they change is merged, in PIECES parts side by side.
TEXTS_A_TASK, PIECES = 4000, 32
# A word's embedding is the sum of two rows: one by the hash of the word, one by that of its
# first STEM_BYTES bytes. So endings do not hide an insult, and a word that shares one row
# with it by chance still differs in the other.
BUCKET_BITS, STEM_BYTES, SIZE = 16, 4, 8
WIDTHS, FILTERS = (1, 2, 3), 8
# Words in fewer labelled texts say nothing: their rows stay zero.
LEAST_TEXTS = 3
EPOCHS, BATCH, RATE = 8, 32, 0.05
# In every step this share of words is known by the stem alone, as words with new endings are.
STEM_ONLY = 0.5
# A language has a threshold of its own from so many texts of each label on. Every fifth text is
# kept for finding thresholds; there, logits are counted in steps of 1 / STEPS.
CALIBRATING_TEXTS, STEPS = 10, 256
# A score from here on means toxic, in every language.
THRESHOLD = 0.3


@dataclass
class Network:
    """``rows`` has two tables of word embeddings and a last row of zeros for padding. ``kernels``
    has a filter bank per place of every width, ``bias`` and ``output`` a number per filter."""
    rows: np.ndarray
    kernels: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    base: np.ndarray

    @staticmethod
    def new(rng: np.random.Generator) -> Network:
        rows = rng.normal(0, 0.1, (2 * (1 << BUCKET_BITS) + 1, SIZE)).astype(np.float32)
        rows[-1] = 0
        filters = len(WIDTHS) * FILTERS
        return Network(rows, rng.normal(0, 0.5, (sum(WIDTHS), SIZE, FILTERS)).astype(np.float32),
                       np.zeros(filters, np.float32), np.abs(rng.normal(0, 0.5, filters)).astype(np.float32), np.zeros(1, np.float32))

    def pool(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The embedded words, and every filter's strongest answer in each text (a row per text)."""
        x = self.rows[words[0]] + self.rows[words[1]]
        answers = np.empty((len(x), len(WIDTHS) * FILTERS), dtype=np.float32)
        at = 0
        for i, width in enumerate(WIDTHS):
            out = answers[:, i * FILTERS:(i + 1) * FILTERS]
            out[:] = x @ self.kernels[at]
            for k in range(1, width):
                out[:-k] += x[k:] @ self.kernels[at + k]
            at += width
        # Every text ends in padding, where no filter starts unless there is nothing else.
        ends = first[1:]
        for k in range(1, max(WIDTHS)):
            answers[ends - k] = -np.inf
        return x, answers, np.maximum.reduceat(answers, first[:-1])

    def logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.maximum(self.pool(words, first)[2] + self.bias, 0) @ self.output + self.base[0]


def embedding_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The two embedding rows of every word, and where each text begins. Words are runs of
    letters and digits in lower case. Each text is followed by padding."""
    words = word_spans(pc.utf8_lower(texts), separators=BREAKS)
    padding = max(WIDTHS)
    first = words.first + padding * np.arange(len(words.first))
    rows = np.full((2, int(first[-1])), 2 << BUCKET_BITS, dtype=np.int64)
    at = np.arange(len(words.starts)) + padding * np.repeat(np.arange(len(texts)), np.diff(words.first))
    for k, ends in enumerate((words.ends, np.minimum(words.ends, words.starts + STEM_BYTES))):
        rows[k, at] = (hash_spans(words.data, words.starts, ends) >> np.uint64(64 - BUCKET_BITS)) + np.uint64(k << BUCKET_BITS)
    return rows, first


def _texts_per_row(rows: np.ndarray, first: np.ndarray, total: int) -> np.ndarray:
    """How many texts use each of ``total`` embedding rows."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    texts = sum(np.bincount(np.unique(text * total + r) % total, minlength=total) for r in rows)
    texts[-1] = 0  # padding
    return texts


LEARNED = ("rows", "kernels", "bias", "output", "base")


def _flat(*parts: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([part[name].reshape(-1) for part in parts for name in LEARNED])


def _unflat(flat: np.ndarray, shapes: list[tuple[int, ...]]) -> list[dict[str, np.ndarray]]:
    """What ``_flat`` joined."""
    ends = np.cumsum([0, *[int(np.prod(shape)) for shape in shapes]])
    return [{name: flat[at + lo:at + hi].reshape(shape) for name, shape, lo, hi in zip(LEARNED, shapes, ends, ends[1:])}
            for at in range(0, len(flat), ends[-1])]


def train(net: Network, seen: dict[str, np.ndarray], known: np.ndarray, rows: np.ndarray, first: np.ndarray, toxic: np.ndarray,
          weight: np.ndarray, rng: np.random.Generator) -> None:
    """Go once through the texts with gradient steps (Adagrad, ``seen`` being its sums of squares)
    on the logistic loss. Only ``known`` embedding rows learn.

    Filters can only speak for toxicity, so that no harmless word makes up for an insult. Only
    a filter's strongest answer in a text reaches the output, so only the words under it are
    corrected."""
    places = np.cumsum([0, *WIDTHS])
    order = rng.permutation(len(toxic))
    for batch in np.split(order, np.arange(BATCH, len(order), BATCH)):
        size = first[batch + 1] - first[batch]
        begin = np.concatenate([[0], np.cumsum(size)])
        words = rows[:, np.repeat(first[batch] - begin[:-1], size) + np.arange(begin[-1])]
        words[0, rng.random(words.shape[1]) < STEM_ONLY] = len(net.rows) - 1
        x, answers, most = net.pool(words, begin)
        strongest = np.where(answers == np.repeat(most, size, axis=0), np.arange(len(x))[:, None], len(x))
        where = np.minimum.reduceat(strongest, begin[:-1])
        active = np.maximum(most + net.bias, 0)
        p = 1 / (1 + np.exp(-(active @ net.output + net.base[0])))
        error = ((p - toxic[batch]) * weight[batch] / len(batch)).astype(np.float32)
        back = error[:, None] * net.output * (active > 0)
        change = {"output": error @ active, "base": error.sum(keepdims=True), "bias": back.sum(axis=0),
                  "kernels": np.zeros_like(net.kernels)}
        touched, pulls = [], []
        for i, width in enumerate(WIDTHS):
            mine = slice(i * FILTERS, (i + 1) * FILTERS)
            for k in range(width):
                at = where[:, mine] + k
                change["kernels"][places[i] + k] = np.einsum("tfs,tf->sf", x[at], back[:, mine])
                touched.append(at.reshape(-1))
                pulls.append((back[:, mine, None] * net.kernels[places[i] + k].T).reshape(-1, SIZE))
        ids, row = np.unique(words[:, np.concatenate(touched)], return_inverse=True)
        pull = np.zeros((len(ids), SIZE), dtype=np.float32)
        np.add.at(pull, row.reshape(-1), np.tile(np.concatenate(pulls), (2, 1)))
        pull[~known[ids]] = 0
        seen["rows"][ids] += pull ** 2
        net.rows[ids] -= RATE * pull / np.sqrt(seen["rows"][ids])
        for name, g in change.items():
            seen[name] += g ** 2
            getattr(net, name)[...] -= RATE * g / np.sqrt(seen[name])
        np.maximum(net.output, 0, out=net.output)


def best_cut(logits: np.ndarray, toxic: np.ndarray, texts: np.ndarray | None = None) -> float:
    """The middle of the widest gap between neighbouring logits of those that tell the labels
    apart best, both labels weighing the same. ``texts`` counts the texts behind each logit."""
    order = np.argsort(logits, kind="stable")
    z, y, n = logits[order], toxic[order], np.ones(len(order)) if texts is None else texts[order]
    right = np.cumsum(n * (y == 0)) / n[y == 0].sum() - np.cumsum(n * (y == 1)) / n[y == 1].sum()
    gap = np.append(np.diff(z), 0)
    right[gap == 0] = -1
    best = np.flatnonzero(right >= right.max() - 1e-9)
    at = best[gap[best].argmax()]
    return float(z[at] + gap[at] / 2)


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All labelled texts ``(id, text, label)``, dealt to tasks of about ``TEXTS_A_TASK``."""
    marks = labels.where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    tasks = marks.count() // TEXTS_A_TASK + 1
    return prefilter(docs.where("text is not null"), marks, "id").repartition(tasks, "id").join(marks.repartition(tasks, "id"), "id")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as the two embedding rows of every word."""
    kept = ["id", "label", "lang", "part"]
    for batch in slices(batches, "text", 2 << 20):
        rows, first = embedding_rows(batch.column("text"))
        words = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(r, pa.int32())) for r in rows]
        yield pa.record_batch([*batch.select(kept).columns, *words], names=[*kept, "words", "stems"])


def _texts_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The embedding rows of encoded texts, where each text begins, and the labels."""
    rows = np.stack([np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in ("words", "stems")]).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(table["words"]).to_numpy())])
    return rows, first, table["label"].to_numpy()


def _per_task(work: Callable[[pa.Table], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The numbers that ``work`` makes of all texts of a task, in pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [b for b in batches if b.num_rows]:
            for k, piece in enumerate(np.array_split(work(pa.Table.from_batches(found).sort_by("id")).astype(np.float32), PIECES)):
                yield pa.record_batch({"piece": pa.array([k], pa.int32()), "numbers": pa.array([piece.tobytes()], pa.binary())})

    return run


def _merged(texts: DataFrame, work: Callable[[pa.Table], np.ndarray], mean: bool) -> np.ndarray:
    """The sum of every number over all tasks, or its mean over the tasks where it isn't 0: a
    rare word's change isn't thinned out by tasks that never met the word."""

    def merge(parts: pa.Table) -> pa.Table:
        total, tasks = 0, 0
        for part in parts["numbers"]:
            numbers = np.frombuffer(part.as_py(), dtype=np.float32)
            total, tasks = total + numbers.astype(np.float64), tasks + (numbers != 0)
        merged = (total / np.maximum(tasks, 1) if mean else total).astype(np.float32)
        return pa.table({"piece": parts["piece"][:1], "numbers": pa.array([merged.tobytes()], pa.binary())})

    schema = "piece int, numbers binary"
    pieces = texts.mapInArrow(_per_task(work), schema).groupBy("piece").applyInArrow(merge, schema).collect()
    return np.concatenate([np.frombuffer(r["numbers"], dtype=np.float32) for r in sorted(pieces, key=lambda r: r["piece"])])


def _fit(texts: DataFrame, tell: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter
         ) -> tuple[Network, dict[str, float]] | None:
    """The network and the threshold of each language (of others under the empty name), learned
    from all ``texts`` (``id``, ``text``, ``label``, ``lang``); nothing while a label has no text.
    ``tell`` may add ``lang`` on the way."""
    spark = texts.sparkSession
    texts = texts.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(5)) == 4).mapInArrow(
        lambda batches: _encode(tell(batches)),
        StructType([texts.schema["id"], *StructType.fromDDL("label int, lang string, part boolean, words array<int>, stems array<int>")])).persist()
    sizes = {(r["part"], r["label"]): r["count"] for r in texts.groupBy("part", "label").count().collect()}
    if len({label for _, label in sizes}) < 2:
        texts.unpersist()
        return None
    apart = len(sizes) == 4  # with too few texts, all serve both purposes
    lessons, for_cuts = (texts.where("not part"), texts.where("part")) if apart else (texts, texts)
    # Every task sends its changes to the whole network, so small partitions learn together.
    lessons = lessons.coalesce(sum(sizes.values()) // TEXTS_A_TASK + 1)
    n = [sum(c for (cut, label), c in sizes.items() if label == y and not (apart and cut)) for y in (0, 1)]
    weights = np.array([0.5 * sum(n) / k for k in n])
    net = Network.new(np.random.default_rng(1))
    total = len(net.rows)
    known = _merged(lessons, lambda found: _texts_per_row(*_texts_of(found)[:2], total), mean=False) >= LEAST_TEXTS
    net.rows[~known] = 0
    state = _flat(vars(net), {name: np.full(getattr(net, name).shape, 1e-3, dtype=np.float32) for name in LEARNED})
    shapes = [getattr(net, name).shape for name in LEARNED]
    for epoch in range(EPOCHS):
        shared = spark.sparkContext.broadcast((state, known))

        def work(found: pa.Table, shared=shared, epoch=epoch) -> np.ndarray:
            start, known = shared.value
            now = start.copy()
            learned, seen = _unflat(now, shapes)
            rows, first, toxic = _texts_of(found)
            train(Network(**learned), seen, known, rows, first, toxic, weights[toxic],
                  np.random.default_rng([epoch, TaskContext.get().partitionId()]))
            return now - start

        state = state + _merged(lessons, work, mean=True)
        shared.destroy()
    net = Network(**_unflat(state, shapes)[0])
    shared = spark.sparkContext.broadcast(net)

    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, first, _ = _texts_of(pa.Table.from_batches([batch]))
                for _ in range(2):  # with all words, then with words known by their stems alone
                    z = np.clip(shared.value.logits(rows, first), -30, 30)
                    yield pa.record_batch({"lang": batch.column("lang"), "label": batch.column("label"),
                                           "z": pa.array(np.rint(z * STEPS).astype(np.int32))})
                    rows[0] = len(shared.value.rows) - 1

    counts = for_cuts.mapInArrow(logits, "lang string, label int, z int").groupBy("lang", "label", "z").count().toPandas()
    texts.unpersist()
    shared.destroy()

    def cut(rows) -> float:
        return best_cut(rows["z"].to_numpy() / STEPS, rows["label"].to_numpy(), rows["count"].to_numpy())

    cuts = {"": cut(counts)}
    for name, mine in counts.groupby("lang"):
        if min(mine.loc[mine["label"] == y, "count"].sum() for y in (0, 1)) >= 2 * CALIBRATING_TEXTS:  # each counts twice
            cuts[str(name)] = cut(mine)
    return net, cuts


def _score(model, text: str, lang: str, clear: str, added: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, cuts = model.value
        for batch in slices(batches, text, 2 << 20):
            cut = np.array([cuts.get(name, cuts[""]) for name in batch.column(lang).to_pylist()])
            z = net.logits(*embedding_rows(batch.column(text))) - cut + np.log(THRESHOLD / (1 - THRESHOLD))
            score = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            kept = batch.drop_columns([lang, clear])
            yield pa.record_batch([*kept.columns, pa.array(score, pa.float64()), pa.array((score >= THRESHOLD).astype(np.int32))],
                                  names=[*kept.schema.names, *added])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, languages: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", lang_col: str = "lang") -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score
    of ``THRESHOLD`` on); underscores follow if ``docs`` has columns of these names.

    ``labels`` tells which ids of ``docs`` are toxic (1) or not (0); other labels teach nothing,
    and of several for one id the highest counts. The language of each text is told from the
    text itself; ``languages`` holds texts in known languages to learn that from. The same
    score means the same decision in every language, as each language's threshold is moved to
    ``THRESHOLD``.

    Null and empty texts get the score of a text without any evidence. Equal texts get equal
    scores. While either label has no text, every score is 0.
    """
    spark = docs.sparkSession
    models = language_models(languages, id_col, text_col, lang_col)
    texts = _labelled(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                      labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")))
    score, predicted, lang, clear = (free_name(docs, n) for n in ("score", "predicted", "lang_pred", "_clear"))
    fitted = _fit(*language_pass(texts, models, "text", ["lang", "clear"]))
    if not fitted:
        return docs.withColumn(score, F.lit(0.0)).withColumn(predicted, F.lit(0))
    model = spark.sparkContext.broadcast(fitted)
    known, tell = language_pass(docs, models, text_col, [lang, clear])
    find = _score(model, text_col, lang, clear, [score, predicted])
    schema = StructType([*docs.schema.fields, StructField(score, DoubleType()), StructField(predicted, IntegerType())])
    return known.mapInArrow(lambda batches: find(tell(batches)), schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents``, learned outside the held-out fold."""
    docs, labels = (corpus_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), labels.where(~in_held_out_fold()), docs.where(~in_held_out_fold()))
    return scored.select("doc_id", F.coalesce(in_held_out_fold(), F.lit(False)).alias("held_out"), "score", "predicted")
