"""Score texts for toxicity with a classifier that doesn't react to which group a text speaks of.

A text's features are its words and the words' beginnings, so inflected forms
count together.  A logistic regression learns their weights from labelled
texts.  Labelled texts often mention some groups mostly in insults, and a plain
classifier then takes the group's name for the insult.  So each sentence that
names a group is also written with the group's name swapped for another, and
training penalises the squared difference between the two scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.wordhash import ALPHANUMERIC, Words, mix, small_batches, words
from encore.session import settled

#: Labelled texts per label value that the model learns from, chosen by a hash of their id.
SAMPLE_TEXTS = 10_000
#: Features among which training chooses, and the texts that must have one.
MAX_FEATURES, MIN_TEXTS = 20_000, 5
#: Weight of the score changes between swapped sentences against the errors on labelled texts.
SWAP_PENALTY = 1.0
#: From this score on, a text is predicted to be toxic.
THRESHOLD = 0.7

#: Names that may take each other's place in a sentence.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("christians", "jews", "muslims", "hindus", "buddhists", "atheists"),
    ("christian", "jewish", "muslim", "hindu", "buddhist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "locals"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("christen", "juden", "muslime"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("chrétiens", "juifs", "musulmans"), ("étrangers", "réfugiés", "immigrés"),
    ("mujeres", "hombres"), ("cristianos", "judíos", "musulmanes"), ("extranjeros", "refugiados", "inmigrantes"),
)

#: Lengths in bytes of the word beginnings that count as features.
_STEMS = (4, 5, 6)
#: Value of the feature that every text has; a large one keeps its weight, and so what training charges for it, small.
_CONSTANT = 10.0
#: How strongly weights are held down, and which part of that makes them exactly zero.
_SHRINKAGE, _SPARSITY = 1e-4, 0.9
#: Tasks per round of training.
_TASKS = 8
_SENTENCE_END = re.compile(r"[.!?\n]+")


class Model(NamedTuple):
    """The weight of each feature, by ascending hash, and the score of a text without any."""

    bias: float
    codes: np.ndarray
    weights: np.ndarray


def _features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each feature in a slice of texts."""
    owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    owners, codes = [owner], [found.hash]
    head = np.zeros(len(owner), dtype=np.uint64)
    for k in range(max(_STEMS)):
        head = head * np.uint64(257) + found.data[np.minimum(found.start + k, len(found.data) - 1)] + np.uint64(1)
        if k + 1 in _STEMS:
            longer = found.end - found.start > k + 1
            owners.append(owner[longer])
            codes.append(mix(head[longer]))
    return np.concatenate(owners), np.concatenate(codes)


def _distinct(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for row, to, found in words(texts, ALPHANUMERIC):
        owner, codes = _features(found)
        order = np.argsort(owner, kind="stable")
        for part in np.split(codes[order], np.searchsorted(owner[order], np.arange(1, to - row))):
            yield np.unique(part).view(np.int64)


def swapped_sentences(text: str, groups: Sequence[Sequence[str]] = GROUPS) -> Iterator[tuple[str, str]]:
    """Each sentence of ``text`` that names a group, together with the same about each other group."""
    others = {name: [x for x in group if x != name] for group in groups for name in group}
    if not others:
        return
    named = re.compile(rf"\b(?:{'|'.join(map(re.escape, others))})\b", re.IGNORECASE)
    for sentence in _SENTENCE_END.split(text):
        for name in named.finditer(sentence):
            for other in others.get(name[0].lower(), ()):
                yield sentence, sentence[: name.start()] + other + sentence[name.end() :]


def _sampled(documents: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """Up to ``sample`` labelled texts of each label, with the number of labels that each stands for."""
    labels = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    draw = [F.xxhash64("labelled"), F.col("labelled")]
    drawn = labels.where("toxic = 0").orderBy(*draw).limit(sample).union(labels.where("toxic = 1").orderBy(*draw).limit(sample))
    stands = labels.groupBy(F.col("toxic").alias("of")).agg(F.greatest(F.count(F.lit(1)) / sample, F.lit(1.0)).alias("stands"))
    drawn = drawn.join(stands, F.col("toxic") == F.col("of"))
    # At most twice the sample: only the texts drawn leave their place.
    return documents.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled")).select("toxic", "stands", F.coalesce("text", F.lit("")).alias("text"))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS, swap_penalty: float = SWAP_PENALTY,
          groups: Sequence[Sequence[str]] = GROUPS) -> Model:
    """Learn from the texts of ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Other values of ``toxic``, and labels without a document, are ignored; a
    null text counts as empty.  Repeated rows count again.  Without texts of
    both kinds, every text gets the share of toxic ones as its score, or 0.5
    if there are none at all.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text")
            codes = list(_distinct(texts))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("stands"), pa.array(codes, pa.list_(pa.int64())),
                                              pa.nulls(len(codes), pa.list_(pa.int64()))], names=names)
            for text in texts.to_pylist():
                pairs = [_distinct(pa.array(pair)) for pair in swapped_sentences(text, groups)]
                if pairs:
                    before, after = zip(*pairs)
                    yield pa.RecordBatch.from_arrays(
                        [pa.nulls(len(pairs), pa.int32()), pa.array(np.ones(len(pairs))),
                         pa.array([np.setdiff1d(a, b) for a, b in zip(before, after)], pa.list_(pa.int64())),
                         pa.array([np.setdiff1d(b, a) for a, b in zip(before, after)], pa.list_(pa.int64()))], names=names)

    names = ["toxic", "stands", "codes", "instead"]
    rows = settled(_sampled(documents, labels, sample).mapInArrow(read, "toxic int, stands double, codes array<long>, instead array<long>"))
    texts = rows.where("toxic is not null")
    sums = texts.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"), F.sum("stands").alias("all"),
                     F.sum(F.col("toxic") * F.col("stands")).alias("all_toxic")).first()
    if not sums.toxic or sums.toxic == sums.n:
        share = ((sums.all_toxic or 0) + 0.5) / ((sums.all or 0) + 1)
        return Model(float(np.log(share / (1 - share))), np.empty(0, np.uint64), np.empty(0))

    rate = sums.toxic / sums.n
    surprise = F.abs(F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n"))
    chosen = (texts.select("toxic", F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
              .where(F.col("n") >= MIN_TEXTS).orderBy(surprise.desc(), "code").limit(MAX_FEATURES).select("code").toArrow())
    codes = np.sort(chosen["code"].to_numpy().view(np.uint64))
    shared = documents.sparkSession.sparkContext.broadcast(codes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = [], []
            for toxic, gone, come in zip(*(batch.column(c).to_pylist() for c in ("toxic", "codes", "instead"))):
                known = [np.flatnonzero(np.isin(shared.value, np.array(x or [], np.int64).view(np.uint64), assume_unique=True)) for x in (gone, come)]
                # A text has the constant feature; between two sentences it cancels out.
                at = np.concatenate([*known, [len(shared.value)] if toxic is not None else []]).astype(np.int32)
                value = np.ones(len(at))
                if toxic is None:
                    value[: len(known[0])] = -1
                else:
                    value[-1] = _CONSTANT
                order = np.argsort(at)
                places.append(at[order])
                values.append(value[order])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("stands"), pa.array(places, pa.list_(pa.int32())),
                                              pa.array(values, pa.list_(pa.float64()))], names=["toxic", "stands", "places", "values"])

    rows = rows.mapInArrow(index, "toxic int, stands double, places array<int>, values array<double>")
    rows = settled(rows.where("toxic is not null or size(places) > 0").groupBy("toxic", "places", "values").agg(F.sum("stands").alias("weight")))
    n = len(codes) + 1
    vector = F.udf(lambda places, values: SparseVector(n, places, values), VectorUDT())
    # A score change x costs log(1 + e^x) + log(1 + e^-x), which is about x^2 / 4 above its least: both labels, once each.
    swaps = rows.where("toxic is null")
    share = F.lit(swap_penalty * sums.all) / swaps.agg(F.sum("weight")).scalar()
    examples = rows.where("toxic is not null").select("toxic", "weight", "places", "values").union(
        swaps.select(F.explode(F.array(F.lit(0), F.lit(1))), F.col("weight") * share, "places", "values"))
    # The sample is small and read once per round: a few tasks are faster than many.
    examples = examples.coalesce(_TASKS).select(F.col("toxic").cast("double").alias("label"), "weight", vector("places", "values").alias("features"))
    fitted = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False, elasticNetParam=_SPARSITY, regParam=_SHRINKAGE, maxIter=100).fit(examples)
    weights = fitted.coefficients.toArray()
    used = np.flatnonzero(weights[:-1])
    return Model(float(weights[-1]) * _CONSTANT, codes[used], weights[used])


def score_texts(documents: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``threshold`` on, else 0).

    A null or empty text gets the score of a text without any known feature.
    Columns of these names that ``documents`` already has are replaced.
    """
    added = ["score", "predicted"]
    documents = documents.drop(*added)
    names = documents.columns
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, codes, weights = shared.value
        # Most features have no weight; a look at their first 20 bits tells.
        likely = np.zeros(1 << 20, dtype=bool)
        likely[codes >> np.uint64(44)] = True
        for batch in small_batches(batches, text_col):
            total = np.full(batch.num_rows, bias)
            for row, to, found in words(batch.column(text_col), ALPHANUMERIC):
                owner, code = _features(found)
                near = np.flatnonzero(likely[code >> np.uint64(44)])
                if not len(near):
                    continue
                owner, code = owner[near], code[near]
                at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
                known = codes[at] == code
                once = np.unique(owner[known] * len(codes) + at[known])
                total[row:to] += np.bincount(once // len(codes), weights[once % len(codes)], minlength=to - row)
            score = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))], names=[*names, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(predict, f"{schema}, score double, predicted int")


def held_out_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fixed third of the ids is held out from training."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(documents, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return score_texts(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
