"""Score texts with a Katz backoff model of word pairs that the same corpus trains.

The chance of a word ``w`` after ``h`` is its discounted count after ``h`` if
the pair was seen, and otherwise ``h``'s backoff weight times the chance of
``w`` alone.  A word that was never seen falls back once more, to the one
unknown word.  Good-Turing estimates discount counts up to ``SMALL``.  Every
history keeps one extra count for what was never seen after it, and its
backoff weight spreads the freed mass so that all chances sum to exactly 1.

How the work is dealt out:

1. Word pairs that make up more than a small share of all tokens are counted
   first.  There are at most ``COMMON`` of them, so their counts are broadcast
   and their tokens are scored where the text is read.
2. Each other token goes to the partition of its word (common words are split
   further, by pair).  There all counts of the pair and the word are at hand.
   What remains open is how large the discounts are, so sums are kept by count.
3. Histories gather their sums in partitions of their own and answer for the
   tokens whose pair was unseen.
4. Sums by document give the scores.

Tokens travel as packed arrays, of which Spark moves a row for each chunk of
texts and partition.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import settled
from encore.llm.wordhash import mix, words

#: Counts up to this one are discounted.
SMALL = 5
#: At most so many pairs, and so many words, are treated as common; their numbers fit into 16 bits.
COMMON = 60_000
#: A pair or word that occurs less often is never common.
COMMON_COUNT = 1_000
CHUNK_TOKENS = 1_000_000
CHUNK_TEXTS = 60_000
#: Tokens that one partition of words holds.
PART_TOKENS = 2_000_000

BEGIN, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
_MESSAGE = "part long, chunk long, data binary"
#: Messages that are for no partition: sums by text, and how many items have each small count.
SCORES, TOTALS = -1, -2


def _pack(*content) -> bytes:
    raw = pickle.dumps(content, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> tuple:
    return pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True))


def _messages(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    parts, chunks, data = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(chunks, pa.int64()), pa.array(data, pa.binary())],
                                      names=["part", "chunk", "data"])


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _narrow(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper 48 bits, which tell words apart well enough, in two arrays."""
    return (code >> np.uint64(32)).astype(np.uint32), (code >> np.uint64(16)).astype(np.uint16)


def _widen(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high.astype(np.uint64) << np.uint64(32)) | (low.astype(np.uint64) << np.uint64(16))


class Chunk(NamedTuple):
    """Tokens of some texts, training texts first."""

    ids: list
    training: int
    word: np.ndarray
    before: np.ndarray
    text: np.ndarray


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Batches have the columns id, training and text."""
    for batch in batches:
        ids, training = batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        parts, start, size = [], 0, 0
        for row, to, w in words(batch.column(2)):
            count = np.diff(w.first)
            text = np.repeat(np.arange(to - row), count + 1)
            word = np.full(len(text), END)
            word[np.arange(len(w.hash)) + np.repeat(np.arange(to - row), count)] = w.hash
            before = np.concatenate(([BEGIN], word[:-1]))
            before[before == END] = BEGIN
            parts.append((word, before, text + row))
            size += len(text)
            if size >= CHUNK_TOKENS or to - start >= CHUNK_TEXTS or to == len(ids):
                word, before, text = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(~training[start:to], kind="stable")
                place = np.empty(to - start, dtype=np.int64)
                place[order] = np.arange(to - start)
                yield Chunk([ids[start + i] for i in order.tolist()], int(training[start:to].sum()), word, before, place[text - start])
                parts, start, size = [], to, 0


class Common(NamedTuple):
    """Sorted hashes of common words and pairs, with their exact counts in training texts."""

    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray


def _find(table: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Place of each code in a sorted table, or -1."""
    if not len(table):
        return np.full(len(code), -1)
    at = np.minimum(np.searchsorted(table, code), len(table) - 1)
    return np.where(table[at] == code, at, -1)


def _coded(table: np.ndarray, code: np.ndarray, runs: bool = False) -> tuple[np.ndarray, ...]:
    """Words as short numbers if they are common, else as hashes; ``runs`` writes repeats of sorted words as counts."""
    counts = ()
    if runs:
        code, n = np.unique(code, return_counts=True)
        counts = (n.astype(np.min_scalar_type(int(n.max(initial=0)))),)
    at = _find(table, code)
    return (*counts, (at + 1).astype(np.uint16), *_narrow(code[at < 0]))


def _decoded(table: np.ndarray, short: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The upper 48 bits of the words' hashes."""
    code = np.concatenate((np.zeros(1, np.uint64), table >> np.uint64(16) << np.uint64(16)))[short]
    code[short == 0] = _widen(high, low)
    return code


def _common(documents: DataFrame) -> tuple[Common, dict[int, tuple[int, int]], int]:
    """Common words and pairs, the history and word of each common pair, and the number of training tokens."""
    schema = "before long, word long, n long"

    def rows(before, word, n) -> pa.RecordBatch:
        signed = [pa.array(np.asarray(x, dtype=np.uint64).view(np.int64)) for x in (before, word)]
        return pa.RecordBatch.from_arrays([*signed, pa.array(np.asarray(n, dtype=np.int64))], names=["before", "word", "n"])

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What has a large share of all tokens has one in some chunks, and those hold most of it.
        for c in _chunks(batches):
            learnt = c.text < c.training
            word, before = c.word[learnt], c.before[learnt]
            yield rows([0], [0], [len(word)])
            least = max(2, len(word) // (2 * COMMON))
            found, n = np.unique(word, return_counts=True)
            yield rows(np.zeros((n >= least).sum()), found[n >= least], n[n >= least])
            often = _find(found[n >= least], word) >= 0
            word, before = word[often], before[often]
            _, first, n = np.unique(_pair(before, word), return_index=True, return_counts=True)
            yield rows(before[first[n >= least]], word[first[n >= least]], n[n >= least])

    guessed = documents.mapInArrow(guess, schema).groupBy("before", "word").agg(F.sum("n").alias("n"))
    guessed = settled(guessed)
    total = (guessed.where("before = 0 and word = 0").first() or {"n": 0})["n"]
    chosen = guessed.where(F.col("n") >= max(COMMON_COUNT, total / COMMON)).where("word <> 0").collect()
    pairs = [(r.before % (1 << 64), r.word % (1 << 64)) for r in chosen if r.before]
    wanted = np.array(sorted({r.word % (1 << 64) for r in chosen}), dtype=np.uint64)
    codes = _pair(*np.array(pairs, dtype=np.uint64).reshape(-1, 2).T)
    parted = dict(zip(codes.tolist(), pairs))
    codes = np.sort(codes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_words, n_pairs = np.zeros(len(wanted), dtype=np.int64), np.zeros(len(codes), dtype=np.int64)
        for c in _chunks(batches):
            learnt = c.text < c.training
            at = _find(wanted, c.word[learnt])
            n_words += np.bincount(at[at >= 0], minlength=len(wanted))
            at = _find(codes, _pair(c.before[learnt][at >= 0], c.word[learnt][at >= 0]))
            n_pairs += np.bincount(at[at >= 0], minlength=len(codes))
        yield rows(np.zeros(len(wanted)), np.arange(len(wanted)), n_words)
        yield rows(np.ones(len(codes)), np.arange(len(codes)), n_pairs)

    counts = [np.zeros(len(wanted), dtype=np.int64), np.zeros(len(codes), dtype=np.int64)]
    if len(wanted):
        for r in documents.mapInArrow(count, schema).groupBy("before", "word").agg(F.sum("n").alias("n")).collect():
            counts[r.before][r.word] = r.n
    return Common(wanted, counts[0], codes, counts[1]), parted, total


def _text_sums(text: np.ndarray, n: int, word_count: np.ndarray, pair_count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: sums of logarithms for the base score and the score, and numbers of tokens.

    The numbers are of known tokens, of seen pairs by count from 1 to
    ``SMALL``, and of words in unseen pairs by count from 0 to ``SMALL`` and
    above.
    """
    def add(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, minlength=n)

    seen = pair_count > 0
    used = np.where(seen, pair_count, word_count)
    # A word's count as a history is its count as a word, and the begin and the end of texts are equally many.
    logs = np.stack([add(np.log10(word_count + 0.1)), add(np.log10(np.maximum(used, 1) / (word_count + 1)))])
    alone = np.where(seen, -1, np.minimum(word_count, SMALL + 1))
    counts = np.stack([add(word_count > 0), *(add(pair_count == r) for r in range(1, SMALL + 1)), *(add(alone == q) for q in range(SMALL + 2))])
    return logs, counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _cut(code: np.ndarray, parts: int) -> np.ndarray:
    """Where each partition's codes begin among sorted codes."""
    return np.searchsorted((code >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))


def _deal(common, parts: int) -> Callable:
    """Send each token to the partition of its word; score those of common pairs here."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = common.value
        for number, c in enumerate(_chunks(batches)):
            chunk = (TaskContext.get().partitionId() << 32) + number
            known = _find(table.words, c.word)
            route = c.word.copy()
            route[known >= 0] = _pair(c.before[known >= 0], c.word[known >= 0])
            given = np.zeros(len(route), dtype=np.int64)
            given[known >= 0] = table.word_counts[known[known >= 0]]
            at = np.full(len(route), -1)
            at[known >= 0] = _find(table.pairs, route[known >= 0])
            here = at >= 0
            sums = _text_sums(c.text[here], len(c.ids), given[here], table.pair_counts[at[here]])
            sizes = np.bincount(c.text, minlength=len(c.ids))
            rows = [(-2 - chunk, chunk, _pack("texts", c.ids, c.training, sizes)), (-2 - chunk, chunk, _pack("sums", *sums))]

            # Common words are spread by pair, all others go by word.
            to = (route >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            order = np.flatnonzero(~here)
            order = order[np.lexsort((c.word[order], to[order]))]
            cuts = np.searchsorted(to[order], np.arange(parts + 1))
            for part in range(parts):
                mine = order[cuts[part] : cuts[part + 1]]
                if len(mine):
                    rows.append((part, chunk, _pack(*_coded(table.words, c.word[mine], runs=True), *_coded(table.words, c.before[mine]),
                                                    c.text[mine].astype(np.uint16), c.training, len(c.ids))))
            yield _messages(rows)

    return deal


def _history_sums(before: np.ndarray, pair_count: np.ndarray, word_count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per history of distinct pairs: pairs and words by small count, and the sum of the words' larger counts."""
    code, at = np.unique(before, return_inverse=True)
    by = lambda of, values=None: np.bincount(at[of], values, minlength=len(code))
    small = np.stack([by(pair_count == r) for r in range(1, SMALL + 1)] + [by(word_count == q) for q in range(1, SMALL + 1)])
    large = word_count > SMALL
    return code, small.astype(np.min_scalar_type(int(small.max(initial=0)))), by(large, word_count[large].astype(float))


def _count(common, parts: int) -> Callable:
    """Count the words and pairs of one partition; pass on sums by text and by history, and open questions."""

    def count(group: pa.Table) -> pa.Table:
        chunks, data = group["chunk"].to_pylist(), group["data"].to_pylist()
        if group["part"][0].as_py() < 0:
            return group.set_column(0, "part", pa.array([SCORES] * len(group), pa.int64()))
        *columns, text, training, texts = zip(*map(_unpack, data))
        del data, group
        base = np.concatenate(([0], np.cumsum(texts)))
        learnt = np.concatenate([t < n for t, n in zip(text, training)])
        text = np.concatenate([t + b for t, b in zip(text, base[:-1])])
        runs, short, *rest = map(np.concatenate, columns)
        found, first, word = np.unique(_decoded(common.value.words, short, *rest[:2]), return_index=True, return_inverse=True)
        fixed = np.concatenate(([0], common.value.word_counts))[short[first]]
        word = np.repeat(word, runs)
        before = _decoded(common.value.words, *rest[2:])
        count = np.bincount(word[learnt], minlength=len(found))
        word_count = np.where(fixed > 0, fixed, count)
        _, first, pair = np.unique(mix(before) ^ (word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_inverse=True)
        pair_count = np.bincount(pair[learnt], minlength=len(first))

        logs, counts = _text_sums(text, int(base[-1]), word_count[word], pair_count[pair])
        rows = [(SCORES, chunk, _pack("sums", logs[:, a:b], counts[:, a:b])) for chunk, a, b in zip(chunks, base, base[1:])]
        own = count[(fixed == 0) & (count > 0)]
        of_counts = [[int((x == r).sum()) for r in range(1, SMALL + 2)] for x in (pair_count, own)]
        rows.append((TOTALS, 0, _pack(*of_counts, len(own))))

        first = first[pair_count > 0]
        code, small, large = _history_sums(before[first], pair_count[pair_count > 0], word_count[word[first]])
        cuts = _cut(code, parts)
        asking = np.flatnonzero(pair_count[pair] == 0)
        asking = asking[np.argsort(before[asking])]
        asked = _cut(before[asking], parts)
        for part in range(parts):
            a, b = cuts[part : part + 2]
            rows.append((part, 0, _pack("sums", code[a:b], small[:, a:b], large[a:b])))
            mine = asking[asked[part] : asked[part + 1]]
            mine = mine[np.argsort(text[mine], kind="stable")]
            ends = np.searchsorted(text[mine], base)
            for i in np.flatnonzero(np.diff(ends)).tolist():
                of = mine[ends[i] : ends[i + 1]]
                rows.append((part, chunks[i], _pack("open", *_narrow(before[of]), (text[of] - base[i]).astype(np.uint16))))
        return pa.Table.from_batches([_messages(rows)])

    return count


def good_turing(of_counts: list[int]) -> np.ndarray:
    """Factors for counts from 0 to ``SMALL`` (the first is unused), from how many items have counts 1 to ``SMALL + 1``.

    Where the corpus is too small for estimates that lie between 0 and 1, a
    constant is taken off each count instead.
    """
    n = np.array([0, *of_counts], dtype=float)
    r = np.arange(1, SMALL + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (SMALL + 1) * n[SMALL + 1] / n[1]
        factors = ((r + 1) * n[2:] / n[1:-1] / r - common) / (1 - common)
    if not (np.isfinite(factors).all() and (factors > 0).all() and (factors < 1).all()):
        factors = (r - (n[1] + 0.5) / (n[1] + 2 * n[2] + 1)) / r
    return np.concatenate(([1.0], factors))


class Discounts(NamedTuple):
    """What all scores share: discounts of pairs and words, training tokens, distinct words, and the unknown word's count."""

    pair: np.ndarray
    word: np.ndarray
    tokens: int
    vocabulary: int
    unknown: float


def _answer(shared: Discounts) -> Callable:
    """Add up one partition's histories and answer the open questions of texts."""
    r = np.arange(1, SMALL + 1)

    def answer(group: pa.Table) -> pa.Table:
        sums, questions = [], []
        for chunk, data in zip(group["chunk"].to_pylist(), group["data"].to_pylist()):
            kind, *content = _unpack(data)
            if kind == "sums":
                code, small, large = content
                freed = ((1 - shared.pair[1:]) * r) @ small[:SMALL]
                followed = (shared.word[1:] * r) @ small[SMALL:] + large
                sums.append((code, freed, followed))
            else:
                questions.append((chunk, *content))
        code, freed, followed = (np.concatenate(x) for x in zip(*sums)) if sums else (np.empty(0, np.uint64), np.empty(0), np.empty(0))
        code, at = np.unique(code, return_inverse=True)
        freed = np.bincount(at, freed, minlength=len(code)) + 1
        weight = np.log10(freed / (1 - np.bincount(at, followed, minlength=len(code)) / (shared.tokens + 1)))
        rows = []
        for chunk, high, low, text in questions:
            at = _find(code, _widen(high, low))
            found = np.where(at >= 0, weight[at], 0.0) if len(code) else np.zeros(len(at))
            asked, at = np.unique(text, return_inverse=True)
            rows.append((SCORES, chunk, _pack("weights", asked, np.bincount(at, found))))
        return pa.Table.from_batches([_messages(rows)])

    return answer


def _finish(shared: Discounts) -> Callable:
    """Turn the sums of a chunk's texts into scores."""

    def finish(group: pa.Table) -> pa.Table:
        logs, counts, weights = 0.0, 0, []
        for kind, *content in map(_unpack, group["data"].to_pylist()):
            if kind == "texts":
                ids, training, sizes = content
            elif kind == "sums":
                logs, counts = logs + content[0], counts + content[1].astype(np.int64)
            else:
                weights.append(content)
        base = logs[0] - sizes * math.log10(shared.tokens + 0.1 * (shared.vocabulary + 1))
        alone = np.log10(np.concatenate(([shared.unknown], shared.word[1:], [1.0])) / (shared.tokens + 1))
        score = logs[1] + np.log10(shared.pair[1:]) @ counts[1 : SMALL + 1] + alone @ counts[SMALL + 1 :]
        # An unseen pair has no count to divide by its history's: the backoff weight makes up for that.
        for text, weight in weights:
            score[text] += weight
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "trained": pa.array(np.arange(len(ids)) < training), "n_tokens": pa.array(sizes, pa.int64()),
                         "n_known": pa.array(counts[0], pa.int64()), "base_score": pa.array(base), "score": pa.array(score)})

    return finish


def katz_scores(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``training`` is true, and score every row's whole text.

    Words are parted by blanks and compared without case; each text ends with
    an end token.  Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known``
    (tokens that training texts have), ``train_tokens``, ``base_score`` (log10
    chance under single-word counts with 0.1 added to each) and ``score`` (log10
    chance under the Katz model).  A null text is an empty one, of one token.
    Without training texts every word is the unknown word, and ``score`` is 0.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(f"`{text_col}`").alias("text"))
    common, pairs, tokens = _common(texts)
    parts = max(1, -(-tokens // PART_TOKENS))
    shared_common = spark.sparkContext.broadcast(common)
    dealt = texts.mapInArrow(_deal(shared_common, parts), _MESSAGE)
    counted = settled(dealt.groupBy("part").applyInArrow(_count(shared_common, parts), _MESSAGE))

    of_pairs, of_words, vocabulary = np.zeros(SMALL + 1), np.zeros(SMALL + 1), len(common.words)
    for r in counted.where(F.col("part") == TOTALS).collect():
        add_pairs, add_words, add = _unpack(bytes(r.data))
        of_pairs, of_words, vocabulary = of_pairs + add_pairs, of_words + add_words, vocabulary + add
    of_small = np.arange(1, SMALL + 1) * of_words[:SMALL]
    word = good_turing(of_words)
    shared = Discounts(good_turing(of_pairs), word, tokens, vocabulary, 1 + float((1 - word[1:]) @ of_small))

    # The common pairs' share in the sums of their histories.
    before = np.array([pairs[int(code)][0] >> 16 << 16 for code in common.pairs], dtype=np.uint64)
    count_of = dict(zip(common.words.tolist(), common.word_counts.tolist()))
    word_counts = np.array([count_of[pairs[int(code)][1]] for code in common.pairs], dtype=np.int64)
    code, small, large = _history_sums(before, common.pair_counts, word_counts)
    cuts = _cut(code, parts)
    rows = [(i, 0, _pack("sums", code[a:b], small[:, a:b], large[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    histories = counted.where("part >= 0").union(spark.createDataFrame(rows, _MESSAGE))

    answers = histories.groupBy("part").applyInArrow(_answer(shared), _MESSAGE)
    found = counted.where(F.col("part") == SCORES).union(answers).groupBy("chunk").applyInArrow(
        _finish(shared), "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double")
    return found.withColumn("train_tokens", F.lit(tokens).cast("long"))


def held_out_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents``; a fixed tenth of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = katz_scores(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
