"""The whole corpus pipeline on a small table with planted copies and odd rows."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from zonelake.llm.packing import CAPACITY

# Made-up rows: three copies of one text, a near copy, a missing and an empty text.
COPY = " ".join(f"harbour{i} light{i * 7}" for i in range(60))
PLANTED = [(900_001, COPY), (900_002, COPY), (900_003, COPY), (900_004, COPY + " again"), (900_005, None), (900_006, "")]


def write_tables(spark, folder: str, source: str, rows: int | None) -> str:
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    planted = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in PLANTED],
                                    "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.unionByName(planted.select(*[F.col(c).cast(docs.schema[c].dataType) for c in docs.columns]))
    labels = spark.read.parquet(os.path.join(source, "labels.parquet"))
    for name, table in (("documents", docs), ("labels", labels)):
        (table if rows is None else table.limit(rows)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_kept_documents_are_packed_once(spark, tmp_path, sf0001):
    tables = write_tables(spark, str(tmp_path), sf0001, None)
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in pieces} & {900_001, 900_002, 900_003, 900_004} == {900_001}
    given = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").collect()}
    packed = {r.doc_id for r in pieces}
    assert packed <= given and len(packed) > len(given) / 2
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= CAPACITY


def test_stages_keep_the_columns_of_documents(spark, tmp_path, sf0001):
    tables = write_tables(spark, str(tmp_path), sf0001, 0)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns and out.count() == 0, name
    assert corpus_pipeline.run(spark, tables).count() == 0
