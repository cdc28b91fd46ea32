"""The corpus pipeline: from raw documents to token files, one stage after the other.

Each stage takes ``(spark, docs, root)``, works on all documents that the stage before it
kept, and returns those that go on with the columns of ``documents``; the last
returns the index of the token files. ``run`` writes every stage's result to a
new folder of the shared checkpoint directory and reads it back for the next.

A document is known by its id and text together. Rows that share an id but hold
different texts are different documents, and so are rows without an id; rows with
the same id and text, or without an id and with the same text, are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontamination, language_id, near_duplicates, source_mix, token_planes
from skyledger.llm.common import materialise, read_table

#: Texts less like every known language than this are taken for noise; prose of a few words scores well above.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter or unlike every language that the documents are labelled with."""
    profiles = language_id.Profiles.collect(language_id.fit_profiles(docs))
    found = language_id.identify(F.col("text"), profiles)
    return docs.filter((found["lang_pred"] != language_id.UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE))


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``_key``, a hash of id and text that is never null."""
    return docs.withColumn("_key", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates, one without an id only if none has one."""
    keyed = with_key(docs)
    groups = near_duplicates.group_near_duplicates(keyed, "_key").select(F.col("doc_id").alias("_key"), "class_id").distinct()
    ids = keyed.select("_key", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_key"))
    kept = groups.join(ids, "_key").groupBy("class_id").agg(first.alias("first")).select("first._key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    for index in decontamination.indexes(read_table(spark, root, "benchmark")):
        docs = docs.filter(F.size(decontamination.item_matches(F.col("text"), index)) == 0)
    return docs


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come in their target shares.

    A document comes as often as the mixture takes its words; a part of a
    document is rounded up or down by a seeded draw, which keeps the sums.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit(source_mix.SEED + 1)), F.lit(1 << 20)) / (1 << 20)
    keyed = with_key(docs)
    copies = (source_mix.mix(keyed, "_key").filter("taken > 0")
              .select(F.col("doc_id").alias("_key"), F.floor(F.col("taken") / F.col("size") + draw).cast("int").alias("_copies"))
              .filter("_copies > 0").dropDuplicates(["_key"]))
    return (keyed.join(copies, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the mixture into token files and return the place of every document in them."""
    return token_planes.read_shards(token_planes.write_shards(docs, token_planes.tokenizer_path()))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
