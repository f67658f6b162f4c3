"""Estimate the languages a text is written in, and how much of it each makes up.

Training counts hashed byte trigrams inside words for each language.  A text is
taken as a mixture: every word comes from one language, drawn by the text's
proportions.  Expectation-maximisation fits the proportions from the words'
trigram likelihoods, and a penalty on each further language keeps chance
resemblance out of the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.wordhash import LOWER, SLICE_BYTES, slices, small_batches, utf8

#: Hashed trigrams per language in the model.
BUCKETS = 1 << 16
#: Labelled texts per language that the model learns from, chosen by a hash of their id.
SAMPLE_TEXTS = 2_000
#: With at most this many languages, a task unfolds the whole model (16 MB) at once instead of the part for each slice.
UNFOLDED_LANGUAGES = 64

UNDETERMINED = "und"
ROUNDS = 12
_SMOOTHING = 0.05

#: A model's entries: what a trigram adds to its language's base, which stands at the bucket ``BUCKETS``.
_ENTRY = np.dtype([("lang", np.int32), ("bucket", np.int32), ("gain", np.float32)])

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[ord("a") : ord("z") + 1] = True
_LETTERS[0x80:] = True


def _trigrams(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram around each word byte, the words' starts, and each text's first word.

    What surrounds a word counts as a blank.
    """
    data = LOWER[raw]
    inside = _LETTERS[data]
    data = np.where(inside, data, 0).astype(np.uint32)
    left, right = np.zeros_like(data), np.zeros_like(data)
    left[1:], right[:-1] = data[:-1], data[1:]
    begins = inside & (left == 0)
    edge = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    left[edge], right[edge - 1] = 0, 0
    begins[edge] = inside[edge]
    code = ((left << 16 | data << 8 | right) * np.uint32(2_654_435_761)) >> np.uint32(16)
    at = np.flatnonzero(inside)
    start = np.flatnonzero(begins)
    return code[at], np.searchsorted(at, start), np.searchsorted(start, bounds)


def _slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, bounds = utf8(texts)
    for row, to in slices(bounds, size):
        yield row, to, data[bounds[row] : bounds[to]], bounds[row : to + 1] - bounds[row]


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample: int = SAMPLE_TEXTS) -> tuple[list[str], np.ndarray]:
    """Learn ``(languages, entries)`` from texts with a known language.

    Only trigrams that a language has take an entry, so the model's size follows
    the texts it learns from, not the number of languages.

    At most ``sample`` whole texts per language count: those whose ids have the
    smallest hashes, so the choice doesn't depend on the order of rows.  Rows
    without text or language are ignored.
    """
    lang, text = F.col(f"`{lang_col}`"), F.col(f"`{text_col}`")
    known = labelled.where(lang.isNotNull() & text.isNotNull())
    known = known.select(lang.alias("lang"), F.xxhash64(F.col(f"`{id_col}`")).alias("draw"), text.alias("text"))
    # Hashes are uniform over 2**64 values: this bound passes a few more than the sample, the window the exact number.
    share = F.least(F.lit(1.0), F.lit(1.5 * sample + 20) / F.count(F.lit(1)))
    limits = known.groupBy(F.col("lang").alias("limited")).agg((share * 2.0**64 - 2.0**63).alias("ceiling"))
    # A row per language is less than the model that all tasks get; so only the texts near the limit leave their place.
    near = known.join(F.broadcast(limits), (F.col("lang") == F.col("limited")) & (F.col("draw") <= F.col("ceiling")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    chosen = near.withColumn("place", place).where(F.col("place") <= sample).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            for label, counts in totals.items():
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                                 names=["lang", "bucket", "n"])
            totals.clear()

        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(0).to_pylist()
            for row, to, raw, bounds in _slices(batch.column(1)):
                for i in range(row, to):
                    a, b = bounds[i - row], bounds[i - row + 1]
                    if b > a:
                        codes, _, _ = _trigrams(raw[a:b], np.array([0, b - a]))
                        if labels[i] not in totals and len(totals) == UNFOLDED_LANGUAGES:
                            yield from counted()
                        totals.setdefault(labels[i], np.zeros(BUCKETS))
                        totals[labels[i]] += np.bincount(codes, minlength=BUCKETS)
        yield from counted()

    counted = chosen.mapInArrow(count, "lang string, bucket long, n double")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    place_of = {name: i for i, name in enumerate(languages)}
    lang = np.array([place_of[x] for x in table["lang"].to_pylist()], dtype=int)
    n = table["n"].to_numpy()
    entries = np.empty(len(n) + len(languages), dtype=_ENTRY)
    entries["lang"] = np.append(lang, np.arange(len(languages)))
    entries["bucket"] = np.append(table["bucket"].to_numpy(), np.full(len(languages), BUCKETS))
    base = np.log(_SMOOTHING / (np.bincount(lang, n, minlength=len(languages)) + _SMOOTHING * BUCKETS))
    entries["gain"] = np.append(np.log1p(n / _SMOOTHING), base)
    return languages, np.sort(entries, order=["bucket", "lang"])


def _unfolded(entries: np.ndarray, n_languages: int, buckets: np.ndarray) -> np.ndarray:
    """Log probabilities of trigrams (buckets x languages)."""
    start, end = (np.searchsorted(entries["bucket"], buckets, side=side) for side in ("left", "right"))
    count = end - start
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    table = np.tile(entries["gain"][len(entries) - n_languages :], (len(buckets), 1))
    table[np.repeat(np.arange(len(buckets)), count), entries["lang"][at]] += entries["gain"][at]
    return table


def _word_scores(entries: np.ndarray, n_languages: int, whole: np.ndarray | None, codes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Log likelihood of each word (words x languages)."""
    if whole is not None:
        return np.add.reduceat(whole[codes], start, axis=0)
    scores = np.empty((len(start), n_languages), dtype=np.float32)
    ends = np.append(start[1:], len(codes))
    for i in range(0, len(start), 1000):
        part = slice(start[i], ends[min(i + 1000, len(start)) - 1])
        buckets, place = np.unique(codes[part], return_inverse=True)
        scores[i : i + 1000] = np.add.reduceat(_unfolded(entries, n_languages, buckets)[place], start[i : i + 1000] - start[i], axis=0)
    return scores


def _fit(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (texts x languages) and log-likelihood of each text, by expectation-maximisation.

    ``likelihood`` is words x languages, scaled to 1 for each word's best language.
    """
    words = np.diff(first)
    owner = np.repeat(np.arange(len(words)), words)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * share[owner]
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, first[:-1], axis=0) / words[:, None]
    total = np.log((likelihood * share[owner]).sum(axis=1))
    return share, np.add.reduceat(total, first[:-1])


def _mixtures(word_scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language proportions of texts that all have words."""
    words = np.diff(first)
    best = word_scores.max(axis=1, keepdims=True)
    single = np.add.reduceat(word_scores - best, first[:-1], axis=0)
    chosen = np.zeros(single.shape)
    chosen[np.arange(len(words)), single.argmax(axis=1)] = 1
    reached = single.max(axis=1)
    share = chosen.copy()
    # A likelihood of zero would never let a language in again.
    likelihood = np.exp(np.maximum(word_scores - best, -30.0)).astype(np.float64)
    penalty = 3 + np.log(words)
    # No mixture is likelier than every word in its own best language.
    open_texts = np.flatnonzero(-reached > penalty)
    while len(open_texts) and chosen.shape[1] > 1:
        at = np.concatenate([np.arange(first[i], first[i + 1]) for i in open_texts])
        part = np.concatenate(([0], np.cumsum(words[open_texts])))
        # The next language is the one that explains best what the chosen ones leave.
        everything, _ = _fit(likelihood[at], part, np.where(chosen[open_texts] > 0, 1.0, 0.5))
        everything[chosen[open_texts] > 0] = -1
        wider = chosen[open_texts].copy()
        wider[np.arange(len(open_texts)), everything.argmax(axis=1)] = 1
        shares, gained = _fit(likelihood[at], part, wider)
        better = gained - reached[open_texts] > penalty[open_texts]
        open_texts = open_texts[better]
        chosen[open_texts], share[open_texts], reached[open_texts] = wider[better], shares[better], gained[better]
        open_texts = open_texts[chosen[open_texts].sum(axis=1) < chosen.shape[1]]
    return share


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``lang_shares``.

    ``lang_shares`` maps each language found to its share of the words;
    ``lang_pred`` is the one with the largest share and ``score`` is that
    share.  A text that is null or has no letter, or a model without
    languages, gives ``und``, 0 and no shares.  Columns of these names that
    ``documents`` already has are replaced.
    """
    languages, weights = model
    added = ["lang_pred", "score", "lang_shares"]
    documents = documents.drop(*added)
    names = documents.columns
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, n = shared.value, len(languages)
        whole = _unfolded(entries, n, np.arange(BUCKETS)) if 0 < n <= UNFOLDED_LANGUAGES else None
        size = SLICE_BYTES if n <= UNFOLDED_LANGUAGES else SLICE_BYTES * UNFOLDED_LANGUAGES // n
        for batch in small_batches(batches, text_col):
            texts = batch.column(text_col)
            shares = np.zeros((len(texts), max(1, len(languages))))
            for row, to, raw, bounds in _slices(texts, size):
                codes, start, first = _trigrams(raw, bounds)
                full = np.flatnonzero(np.diff(first))
                if not len(full) or not languages:
                    continue
                scores = _word_scores(entries, n, whole, codes, start)
                shares[row + full] = _mixtures(scores, np.append(first[full], first[-1]))
                for i in full.tolist():
                    # Characters beyond ASCII may all be signs; a look at the text decides.
                    part = raw[bounds[i] : bounds[i + 1]]
                    if not _LETTERS[:0x80][LOWER[part[part < 0x80]]].any() and not any(map(str.isalpha, part.tobytes().decode())):
                        shares[row + i] = 0
            top = shares.argmax(axis=1)
            score = shares[np.arange(len(top)), top]
            found = [[(languages[j], float(s[j])) for j in np.flatnonzero(s)] for s in shares]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([languages[t] if s else UNDETERMINED for t, s in zip(top, score)], pa.string()),
                 pa.array(score), pa.array(found, pa.map_(pa.string(), pa.float64()))],
                names=[*names, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(predict, f"{schema}, lang_pred string, score double, lang_shares map<string, double>")


def keep_identified(documents: DataFrame, model: tuple[list[str], np.ndarray], min_share: float = 0.0,
                    text_col: str = "text") -> DataFrame:
    """The documents in which a language is found, and of which the largest makes up at least ``min_share``.

    Texts without letters go.  A model without languages can't tell, so all documents stay.
    """
    if not model[0]:
        return documents
    # Columns that share a name with the predictions keep their own values.
    own = {c: f"__{c}" if c in ("lang_pred", "score", "lang_shares") else c for c in documents.columns}
    found = identify(documents.withColumnsRenamed(own), model, own[text_col])
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_share))
    return found.select(*(F.col(f"`{now}`").alias(c) for c, now in own.items()))


def held_out_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language; a fixed quarter of the ids is held out from training."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(documents.where(~held_out))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")
