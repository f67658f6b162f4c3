"""Prepare a corpus for training: five stages, each over all that the one before kept.

``run`` applies the stages to the ``documents`` table.  Each stage's result is
written to the shared folder and read again, so a lost executor or a stopped
job repeats one stage at most, also when another session goes on with it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, languages, near_duplicates, pieces, pseudonyms
from encore.session import shared_dir
from encore.sources.snapshots import input_tag, latest_version, run_folder, write_version


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in which a language is found, also several; without any labels to learn from, keep all."""
    return languages.keep_identified(docs, languages.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages of the ``benchmark`` table; drop documents that mostly consist of them."""
    return decontamination.remove_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, pseudonyms.pseudonym_key(spark))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's pieces, and check that they decode to the same text (``lossless``)."""
    return pieces.encode(docs, pieces.default_model(), check=True)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark),
    ("personal_data", replace_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``root``; the result has its columns, ``pieces`` and ``lossless``.

    Texts that are null, empty or without letters are dropped by the first
    stage, copies and near copies by the second.  A stage that an earlier run
    finished on the same files, with the same secret and tokenizer, is not run
    again.
    """
    settings = f"{spark.conf.get(pseudonyms.KEY_SETTING, '')}:{pieces.default_model()}"
    base = f"{shared_dir(spark)}/corpus/{input_tag(root)}-{hashlib.sha256(settings.encode()).hexdigest()[:12]}"
    folder = run_folder(spark, base, [f"{root}/documents.parquet", f"{root}/benchmark.parquet"])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        done = latest_version(spark, f"{folder}/{name}")
        docs = spark.read.parquet(done) if done else write_version(stage(spark, docs, root), f"{folder}/{name}")
    return docs
