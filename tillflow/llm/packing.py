"""Packs documents into token sequences of one length: concatenate, then cut.

The tokens of all documents form one stream, which is cut every ``SEQUENCE_TOKENS`` tokens. The
first pass encodes every document once and writes its ids with the number of tokens before it
in its partition. Running sums over the partitions' totals, one row each, then give every
document its place in the whole stream. The second pass cuts the documents at the fixed
boundaries; a document or sequence that crosses one leaves a piece on either side. Only the last
sequence can be short.

Defined results: a null or empty text is the closing token alone. Repeated rows are packed once
each. Without documents there are no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.tokens import ID_BYTES, tokenizer_source, worker_encoder
from tillflow.session import run_folder

SEQUENCE_TOKENS = 2048
END_ID = 1


def encoded(docs: DataFrame, source: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``ids``, ``part`` and ``before``, the tokens ahead of the document in its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(source), end_id.to_bytes(ID_BYTES, "little")
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, before = [], []
            for text in batch.column(1):
                ids.append(encoder.encode(text.as_py()) + end)
                before.append(total)
                total += len(ids[-1]) // ID_BYTES
            parts = pa.array([part] * len(ids), pa.int32())
            columns = [batch.column(0), pa.array(ids, pa.binary()), parts, pa.array(before, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "part", "before"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary, part int, before long"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def pack(
    docs: DataFrame, source: str | None = None, length: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``) in a sequence of ``length`` tokens.

    ``start`` counts the document's tokens before the piece and ``offset`` the sequence's;
    ``ids`` holds the piece as little-endian unsigned 32-bit numbers.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "packing")
    stream = encoded(docs, source or tokenizer_source(), end_id)
    stream.write.option("compression", "zstd").parquet(folder)
    stream = spark.read.parquet(folder).withColumn("doc_tokens", F.octet_length("ids") / ID_BYTES)
    stream = stream.withColumn("doc_tokens", F.col("doc_tokens").cast("long"))

    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = spark.read.parquet(folder).groupBy("part").agg(
        F.max(F.struct("before", F.octet_length("ids").alias("bytes"))).alias("last")
    )
    tokens = F.col("last.before") + (F.col("last.bytes") / ID_BYTES).cast("long")
    offsets = totals.select("part", F.coalesce(F.sum(tokens).over(ahead), F.lit(0)).alias("parts_before"))

    placed = stream.join(F.broadcast(offsets), "part").withColumn("at", F.col("parts_before") + F.col("before"))
    first = F.floor(F.col("at") / length)
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)

    def piece(sequence: Column) -> Column:
        begin = F.greatest(sequence * length, F.col("at"))
        end = F.least((sequence + 1) * length, F.col("at") + F.col("doc_tokens"))
        start, size = begin - F.col("at"), end - begin
        cut = F.substring("ids", (start * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int"))
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            cut.alias("ids"),
            sequence.alias("sequence_id"),
            (begin - sequence * length).alias("offset"),
        )

    cut = F.explode_outer(F.transform(F.sequence(first, last), piece)).alias("piece")
    return placed.select("doc_id", "doc_tokens", cut).select("doc_id", "doc_tokens", "piece.*")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens, with a checksum of their ids."""
    return pack(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
