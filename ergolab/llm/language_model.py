"""Probability of texts under a subword lattice.

An existing subword vocabulary spells each word in many ways. The probability of the word is
the sum over all of them, which a forward pass over the lattice gives in log
space. The scores of the vocabulary are ranks; they start the weights, and expected
piece counts over the words of the training texts refine them. Words that occur in the
training texts and words that do not are scored in the same way.

Each domain of the training texts, such as a language, has weights of its own, however few texts it has.
The probability of a text is the sum over the domains, so a text to score needs no domain.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.llm.text import mix, read, remainder, stored

COMMON_WORDS = 1 << 16
ROUNDS = 2
LOG_10 = math.log(10)
SPACE = "▁"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORDS_AT_ONCE = 200_000


def words_of(text: str | None) -> list[bytes]:
    """Words parted by white space, with A-Z lower-cased."""
    return (text or "").encode().translate(_LOWER).split()


def start_weights(model: bytes) -> tuple[list[str], np.ndarray]:
    """The pieces of a sentencepiece vocabulary and their log probability, by Zipf's law over its scores."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    ranked = sorted((-pieces.get_score(k), pieces.id_to_piece(k)) for k in range(pieces.get_piece_size()) if not (pieces.is_control(k) or pieces.is_unknown(k)))
    weights = 1 / (np.arange(len(ranked)) + 3)
    return [piece for _, piece in ranked], np.log(weights / weights.sum())


class Lattice:
    """All ways to spell words with the pieces of a vocabulary, for many words at once.

    ``weights`` holds the log probability of each piece, with one column per domain.
    """

    def __init__(self, pieces: list[str], weights: np.ndarray):
        self.weights = np.vstack([weights, np.full(weights.shape[1], -np.inf)])
        self.longest, self.missing = max(map(len, pieces)), len(pieces)
        hashes = np.empty(len(pieces), np.uint64)
        for rows, codes in by_length(pieces):
            hashes[rows] = self._hash(codes)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.likely = np.zeros(1 << 20, bool)  # most strings are no piece, which this tells without a search
        self.likely[hashes >> np.uint64(44)] = True
        numbers = {p: k for k, p in enumerate(pieces)}
        self.bytes = [numbers.get(f"<0x{b:02X}>") for b in range(256)]

    @staticmethod
    def _hash(codes: np.ndarray) -> np.ndarray:
        value = np.zeros(len(codes), np.uint64)
        for column in codes.T:
            value = mix(value * np.uint64(31) + column + np.uint64(1))
        return value

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """Number of the piece at each place of each word, by length, or ``missing``."""
        n, size = codes.shape
        out = np.full((n, size, self.longest), self.missing)
        value = np.zeros((n, size), np.uint64)
        for k in range(min(self.longest, size)):
            value = mix(value[:, : size - k] * np.uint64(31) + codes[:, k:] + np.uint64(1))
            row, place = np.nonzero(self.likely[value >> np.uint64(44)])
            asked = value[row, place]
            at = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
            out[row, place, k] = np.where(self.hashes[at] == asked, self.order[at], self.missing)
        return out

    def spelled(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each character as the bytes of it."""
        each, place = np.unique(codes, return_inverse=True)
        parts = [[self.bytes[b] for b in chr(int(c)).encode()] for c in each]
        values = np.array([self.weights[p].sum(axis=0) if None not in p else np.full(self.weights.shape[1], -20.0 * len(p)) for p in parts])
        return values[place.reshape(codes.shape)]

    def arcs(self, numbers: np.ndarray, spelled: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, piece numbers and log weights of the arcs that lead to a position."""
        lengths = np.arange(1, min(self.longest, end) + 1)
        found = numbers[:, end - lengths, lengths - 1]
        weights = self.weights[found]
        weights[:, 0] = np.where((found[:, 0] == self.missing)[:, None], spelled[:, end - 1], weights[:, 0])
        return end - lengths, found, weights

    def forward(self, numbers: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all ways to reach each position, by word and domain."""
        n, size = numbers.shape[:2]
        reached = np.zeros((n, size + 1, self.weights.shape[1]))
        for end in range(1, size + 1):
            starts, _, weights = self.arcs(numbers, spelled, end)
            values = reached[:, starts] + weights
            top = values.max(axis=1, keepdims=True)
            reached[:, end] = top[:, 0] + np.log(np.exp(values - top).sum(axis=1))
        return reached

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each domain."""
        out = np.empty((len(words), self.weights.shape[1]))
        for rows, codes in by_length(words):
            out[rows] = self.forward(self.numbers(codes), self.spelled(codes))[:, -1]
        return out

    def expect(self, words: list[str], times: np.ndarray | None = None) -> np.ndarray:
        """Expected number of uses of each piece over all words, each as many ``times`` as it occurs, for a single domain."""
        times = np.ones(len(words)) if times is None else times
        uses = np.zeros(self.missing + 1)
        for rows, codes in by_length(words):
            numbers, spelled = self.numbers(codes), self.spelled(codes)
            reached = self.forward(numbers, spelled)
            share = np.zeros(reached.shape[:2])
            share[:, -1] = times[rows]
            for end in range(codes.shape[1], 0, -1):
                starts, found, weights = self.arcs(numbers, spelled, end)
                use = share[:, end, None] * np.exp(reached[:, starts, 0] + weights[..., 0] - reached[:, end])
                share[:, starts] += use
                uses += np.bincount(found.ravel(), use.ravel(), len(uses))
        return uses[:-1]


def by_length(words: list[str], at_once: int = 4_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and character codes of words of one length, some thousand at a time."""
    lengths = np.array([len(w) for w in words], np.int64)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for k in range(0, len(rows), at_once):
            part = rows[k : k + at_once]
            text = "".join([words[r] for r in part]).encode("utf-32-le")
            yield part, np.frombuffer(text, np.uint32).reshape(len(part), -1).astype(np.uint64)


def _large_batches(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Batches put together until they have some ten thousand rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count of each word in the training texts of a domain, in parts; domain -1 and
    a count of 0 stand for texts that are held out."""
    counts: dict[int, Counter] = defaultdict(Counter)

    def flush():
        rows = [(word, domain, n) for domain, found in counts.items() for word, n in found.items()]
        counts.clear()
        word, domain, n = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(word, pa.binary()), pa.array(domain, pa.int32()), pa.array(n, pa.int64())], ["word", "domain", "n"])

    for batch in batches:
        for text, domain in zip(batch["text"], batch["domain"].to_pylist()):
            words = words_of(text.as_py())
            counts[domain].update(dict.fromkeys(words, 0) if domain < 0 else words)
            if sum(map(len, counts.values())) > _WORDS_AT_ONCE:
                yield flush()
    yield flush()


def refine_weights(words: DataFrame, pieces: list[str], weights: np.ndarray, strength: float = 1000.0) -> np.ndarray:
    """One step of expectation-maximisation for each domain over its words; the
    old weights count as ``strength`` pieces seen before. ``words`` has the ``counts`` of a word by domain."""
    shared = words.sparkSession.sparkContext.broadcast((pieces, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, old = shared.value
        lattices = [Lattice(names, old[:, k : k + 1]) for k in range(old.shape[1])]
        uses = np.zeros(old.shape)
        for batch in _large_batches(batches):
            counts = np.array(batch["counts"].to_pylist())
            texts = np.array([SPACE + w.decode() for w in batch["word"].to_pylist()], object)
            for k, lattice in enumerate(lattices):
                if (here := counts[:, k] > 0).any():
                    uses[:, k] += lattice.expect(texts[here].tolist(), counts[here, k])
        piece, domain = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(domain, pa.int32()), pa.array(piece, pa.int32()), pa.array(uses[piece, domain])], ["domain", "piece", "uses"])

    found = np.zeros(weights.shape)
    uses = words.select("word", "counts").mapInArrow(run, "domain int, piece int, uses double").groupBy("domain", "piece").agg(F.sum("uses").alias("uses"))
    for row in uses.collect():  # bounded by the vocabulary and the number of domains
        found[row["piece"], row["domain"]] = row["uses"]
    return np.log((found + strength * np.exp(weights)) / (found.sum(axis=0) + strength))


def score_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Log10 probability of every row of ``docs`` (doc_id, text, held_out and, if there, domain).

    The model learns from the rows that are not held out, and from the domain of these only. Returns ``doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score``: tokens are the words and one end per text, ``n_known``
    of them occur in training texts, and ``base_score`` is that of word counts with one
    added to each. A null or empty text is its end alone. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    domain = F.col("domain").cast("string") if "domain" in docs.columns else F.lit("")
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", F.coalesce("held_out", F.lit(True)).alias("held_out"), F.coalesce(domain, F.lit("")).alias("domain"))
    sizes = docs.where("NOT held_out").groupBy("domain").count().orderBy(F.desc("count"), "domain").collect() or [("", 0)]
    ends = docs.where("NOT held_out").count()
    number = F.coalesce(*[F.when(F.col("domain") == r[0], k) for k, r in enumerate(sizes)], F.lit(0))
    docs = docs.withColumn("domain", F.when(F.col("held_out"), -1).otherwise(number).cast("int"))
    counts = [F.sum(F.when(F.col("domain") == k, F.col("n")).otherwise(0)) for k in range(len(sizes))]
    words = docs.select("text", "domain").mapInArrow(_word_counts, "word binary, domain int, n long").groupBy("word").agg(F.array(*counts).alias("counts"), F.sum("n").alias("count"))
    words = stored(words, "words")
    seen = words.where("count > 0").agg(
        F.sum("count"), F.count("*"), F.array(*[F.sum(F.col("counts")[k]) for k in range(len(sizes))])
    ).first()
    tokens, kinds = (seen[0] or 0) + ends, seen[1] + (ends > 0)
    texts_in = [r[1] for r in sizes]
    texts_in[0] += ends - sum(texts_in)
    tokens_in = [(n or 0) + m for n, m in zip(seen[2], texts_in)]

    pieces, start = start_weights(model)
    weights = np.repeat(start[:, None], len(sizes), axis=1)
    for _ in range(ROUNDS):
        weights = refine_weights(words.where("count > 0"), pieces, weights)
    shared = spark.sparkContext.broadcast((pieces, weights))

    def judge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in _large_batches(batches):
            scores = lattice.score([SPACE + w.decode() for w in batch["word"].to_pylist()]) / LOG_10
            count = batch["count"].to_numpy()
            base = np.log10((count + 1) / (tokens + kinds + 1))
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(count > 0), pa.array(base), pa.array(list(scores), pa.list_(pa.float64()))], ["word", "known", "base", "score"])

    judged = stored(words.mapInArrow(judge_all, "word binary, known boolean, base double, score array<double>"), "judged")
    # Common words are in nearly every text; looked up in place, they never meet in one task.
    common = judged.join(F.broadcast(words.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).select("word")), "word").collect()
    common = spark.sparkContext.broadcast({bytes(r["word"]): (r["known"], r["base"], *r["score"]) for r in common})
    end_base = math.log10((ends + 1) / (tokens + kinds + 1))
    shares = [math.log10(max(m, 0.5) / max(ends, 1)) for m in texts_in]
    end_scores = [share + math.log10(max(m, 0.5) / max(n, 1)) for share, m, n in zip(shares, texts_in, tokens_in)]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = common.value
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), batch["held_out"].to_pylist(), batch["text"])
            while part := list(islice(rows, 500)):
                out, rare, counts, owner = [], [], [], []
                for k, (doc_id, text_hash, held, text) in enumerate(part):
                    words, n_known, base, score = words_of(text.as_py()), int(ends > 0), end_base, list(end_scores)
                    for word, n in Counter(words).items():
                        if (found := table.get(word)) is None:
                            rare.append(word), counts.append(n), owner.append(k)
                        else:
                            n_known, base = n_known + n * found[0], base + n * found[1]
                            score = [s + n * f for s, f in zip(score, found[2:])]
                    out.append((doc_id, text_hash, held, len(words) + 1, n_known, base, score))
                at = np.concatenate([np.arange(len(part)), np.array(owner, np.int64)])
                pad = [None] * len(rare)
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(columns[0], pa.int64()).take(pa.array(at)),
                        pa.array(columns[1], pa.int64()).take(pa.array(at)),
                        pa.array([None] * len(part) + rare, pa.binary()),
                        pa.array([None] * len(part) + counts, pa.int64()),
                        *(pa.array([*c, *pad], kind) for c, kind in zip(columns[2:], (pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64())))),
                    ],
                    ["doc_id", "text_hash", "word", "n", "held_out", "n_tokens", "n_known", "base", "score"],
                )

    found = stored(
        docs.mapInArrow(look_up, "doc_id long, text_hash long, word binary, n long, held_out boolean, n_tokens long, n_known long, base double, score array<double>"), "word_uses"
    )
    rare = found.where("word IS NOT NULL").select("doc_id", "text_hash", "word", "n").join(judged, "word")
    rare = rare.groupBy("doc_id", "text_hash").agg(
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("more_known"), F.sum(F.col("n") * F.col("base")).alias("more_base"), F.array(*[F.sum(F.col("n") * F.col("score")[k]) for k in range(len(sizes))]).alias("more_score")
    ).toDF("id", "hash", "more_known", "more_base", "more_score")
    texts = found.where("word IS NULL").drop("word", "n")
    # A row that occurs several times has added its rare words as often.
    copies = texts.groupBy("doc_id", "text_hash").agg(F.count("*").alias("copies")).where("copies > 1").toDF("copy_id", "copy_hash", "copies")
    same = lambda a, b: F.col("doc_id").eqNullSafe(F.col(a)) & F.col("text_hash").eqNullSafe(F.col(b))
    joined = texts.join(rare, same("id", "hash"), "left").join(copies, same("copy_id", "copy_hash"), "left")
    add = lambda column, more: F.col(column) + F.coalesce(F.col(more) / F.coalesce("copies", F.lit(1)), F.lit(0))
    by_domain = F.array(*[F.col("score")[k] + F.coalesce(F.col("more_score")[k] / F.coalesce("copies", F.lit(1)), F.lit(0)) for k in range(len(sizes))])
    top = F.array_max("by_domain")
    joined = joined.withColumn("by_domain", by_domain)
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        add("n_known", "more_known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        add("base", "more_base").alias("base_score"),
        (top + F.log10(F.aggregate("by_domain", F.lit(0.0), lambda total, s: total + F.pow(F.lit(10.0), s - top)))).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document; a seventh of the ids is held out from learning."""
    docs = read(spark, base_dir, "documents")
    docs = docs.select("doc_id", "text", F.col("lang").alias("domain"), (remainder(F.col("doc_id"), 7) == 2).alias("held_out"))
    return score_texts(docs, read_pieces())


def read_pieces(folder: str | None = None) -> bytes:
    """The 32,000-piece vocabulary in the tokenizer folder (default: TOKENIZER_DIR)."""
    import os

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()
