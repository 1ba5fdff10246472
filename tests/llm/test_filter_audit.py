"""The filter audit and the matrix under it against plain Python."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from riskframe.llm.filter_audit import audit_filters, document_filter_audit
from riskframe.llm.term_matrix import term_matrix

DOC = "doc_id long, text string, source string"


def plain(rows, labels):
    """Apply the filters one after the other, document by document."""
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    judged = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        judged.append((source or "", i, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and first[text] < i}))
    out, removed_in_all = {}, Counter()
    for part in {p for p, _, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [(i, f) for p, i, f in judged if p == part], []
            for step, name in enumerate(order, 1):
                here = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                removed_in_all[part, name] += len(here)
                out[part, order, step] = (
                    len(left), len(here), sum(f[name] for _, f in gone),
                    sum(f[name] and sum(f.values()) == 1 for p, _, f in judged if p == part),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in here), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in here))
                gone += here
    return {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def as_dict(df):
    rows = df.collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows)
    return got


def test_small_documents_in_every_order(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", " \t", long, long, long + " #", long.upper(), "a " * 300, "a " * 300, "A|B", long + " x\x0b\x0cy", long]
    rows = [(i, t, [None, "", "site", "Site"][i % 4]) for i, t in enumerate(texts)]
    rows += [(None, long, "site"), (3, long, "site"), (3, "short", "site")]
    labels = {0: (1, 0), 3: (1, 1), 4: (1, None), 7: (0, 1), 8: (None, 1)}
    docs = spark.createDataFrame(rows, DOC).withColumn("part", F.lit(1)).withColumn("failed", F.lit("x")).repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert as_dict(audit_filters(docs, marks)) == plain(rows, labels)
    assert audit_filters(docs.limit(0), marks).count() == 0


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_matrix_holds_every_word(spark, hash_bits):
    texts = ["b a  b", None, "", "a\x0bc\x1fd é", "b " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    matrix, dictionary = term_matrix(docs, hash_bits=hash_bits)
    word = {r.term: r.word for r in dictionary.collect()}
    assert sorted(word.values()) == ["a", "b", "c\x1fd", "é"]
    got = {r.doc.doc_id: dict(zip([word[t] for t in r.terms], r.times)) for r in matrix.collect()}
    assert got == {i: dict(Counter(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t in enumerate(texts)}


@pytest.mark.parametrize("tables", ["smallest_dir", "odd_dir"])
def test_document_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert as_dict(document_filter_audit(spark, folder)) == plain(rows, labels)
