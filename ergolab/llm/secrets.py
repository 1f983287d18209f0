"""Find credentials in texts and take them out.

Patterns find candidates, which also match card numbers, ids and names of things. A value that has
the form of a known kind of key is a secret. A random forest judges all others. It
looks at the length of a candidate, the changes between kinds of characters, how much of it
common words cover, whether it is part of a path, and the words beside it. It learns from
labelled findings: those of earlier reviews, or examples that are made from usual names and values.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Set
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.llm.text import BY_SYMBOL, hash_words, join_by_text, read, stored, text_chunks

#: Keys whose form tells what they are: access keys of common services and signed web tokens.
KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:A[KS]IA[0-9A-Z]{16}|AIza[\w-]{35}|gh[oprsu]_[A-Za-z0-9]{30,}|github_pat_\w{20,}|glpat-[\w-]{20,}|xox[abeoprs]-[\w-]{10,}"
    r"|[rs]k_(?:live|test)_[A-Za-z0-9]{10,}|sk-(?=[\w-]*[0-9])[\w-]{20,}|eyJ[\w-]{8,}\.eyJ[\w-]{8,}(?:\.[\w-]+)?)(?![A-Za-z0-9])"
)
#: A value of 8 or more characters after an equals sign, a colon or the scheme of an authorization header.
ASSIGNED = re.compile(r"""(?:[=:]|[Bb]earer(?=\s)|BEARER(?=\s)|[Bb]asic(?=\s))[ \t]*(?:["']([^\s"']{8,})(?=["'])|([^\s"'<>&=][^\s"'<>&]{7,}))""")
#: A run of 16 or more characters of keys, with a digit in it, that is not itself a name set to a value, or any quoted value of 8 or more.
CANDIDATE = re.compile(
    r"""(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}+(?!=["']?[A-Za-z0-9+/_-])={0,2}|(?<=[=:] ["'])[^\s"']{8,}(?=["'])|(?<=[=:]["'])[^\s"']{8,}(?=["'])"""
)
#: Ends of the names that credentials are commonly given, such as DB_PASSWORD or apiKey.
NAME = re.compile(r"(?:token|secret|passw(?:or)?d|passphrase|pwd|credentials?|bearer|(?:^|[_-]|api|access|secret|private)key|(?:^|[_-])auth)$", re.IGNORECASE)
PASSWORD = re.compile("(?:secret|passw(?:or)?d|passphrase|pwd)$", re.IGNORECASE)
#: The password in an address, between the user and the host.
ADDRESS = re.compile(r"://[^\s:/@]+:([^\s/@]{4,})@")
SCHEME = re.compile(r"(?:\bbearer|\bauthorization[\"']?\s*[=:]\s*[\"']?\w+)\s+[\"']?$", re.IGNORECASE)
CALL = re.compile(r"[A-Za-z_][\w.]*[(\[]")
#: Words beside a candidate are told apart by a hash.
BESIDE = [f"beside{k}" for k in range(24)]
FEATURES = ["length", "changes", "digits", "upper", "kinds", "covered", "path", "assigned", "quoted", "named", "password", "near_words", "known", *BESIDE]
WORD = re.compile(r"[^\W\d_]{3,}")
#: Parts of names and of values, also where only capitals part them.
PART = re.compile(r"[A-Z]?[^\W\d_A-Z]{2,}|[A-Z]{2,}")

#: Words that names of things are commonly made of.
COMMON = frozenset(
    "access account action active address admin album amount app archive article asset audio author backup base batch beta block book "
    "branch bucket build button cache category chapter check city class client code color column config content count country customer "
    "daily data date default delete demo detail device draft edit email entry error event export feature field file filter final first "
    "folder form format frame group guest header height history home host hour image import index input invoice item job key label "
    "language last layout level limit link list local log main map menu message meta method mobile mode model month monthly name new next "
    "node note number object offer option order output owner page parent part partner path payment photo plan post price primary "
    "private process product profile project public query queue range record region release report request result review role root "
    "sale sample schedule score search section select server service session setting shop short size sort source stage start state "
    "status step store style summary system table tag target task team template test text theme thread ticket time title total track "
    "type update upload user value version video view volume web week weekly width window worker year".split()
)


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def _name(before: str) -> str:
    left = re.findall(r"[\w-]+", before)
    return left[-1].lower() if left else ""


def _spans(text: str) -> list[tuple[int, int, bool]]:
    """(start, end, of a known form) of each candidate; of those that overlap, the surest one."""
    found = [(*m.span(), True) for m in KNOWN.finditer(text)]
    for match in ASSIGNED.finditer(text):
        start, end = match.span(1) if match[1] else match.span(2)
        before = text[max(0, start - 60) : start]
        if match[2]:
            end = start + len(match[2].rstrip(".,;:!?)]}"))
            digits = re.search("[0-9]", match[2]) or PASSWORD.search(_name(before))
            if end - start < 8 or not digits or CALL.match(match[2]):
                continue
        if NAME.search(_name(before)) or SCHEME.search(before):
            found.append((start, end, False))
    found += [(*m.span(1), False) for m in ADDRESS.finditer(text)]
    found += [(*m.span(), False) for m in CANDIDATE.finditer(text)]
    if len(found) < 2:
        return found
    kept: list[tuple[int, int, bool]] = []
    # By place; at one place the known form first, then the longest.
    for span in sorted(found, key=lambda s: (s[0], not s[2], -s[1])):
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
        elif span[1] > kept[-1][1] or span[2]:
            kept[-1] = (kept[-1][0], max(span[1], kept[-1][1]), kept[-1][2] or span[2])
    return kept


def candidates_of(text: str, common: Set[int]) -> Iterator[tuple]:
    """(start, end, value, word before, features) of each candidate in one text; ``common`` has hashes of words."""
    for start, end, known in _spans(text):
        value, before, after = text[start:end], text[max(0, start - 60) : start], text[end : end + 60]
        kinds = [_kind(c) for c in value]
        parts = PART.findall(value)
        covered = sum(len(w) for w, h in zip(parts, _word_hashes(parts).tolist()) if h in common) / len(value)
        name, scheme = _name(before), bool(SCHEME.search(before))
        address = before.rpartition("://")[2].endswith(":") and after.startswith("@")
        beside = {crc32(w.lower().encode()) % len(BESIDE) for w in [*PART.findall(before)[-2:], *PART.findall(after)[:1]]}
        yield start, end, value, name, [
            float(len(value)),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
            kinds.count(0) / len(value),
            kinds.count(2) / len(value),
            float(len(set(kinds))),
            covered,
            float("/" in value or before.endswith(("/", "\\", "."))),
            float(scheme or bool(re.search(r"[=:]\s*[\"']?$", before))),
            float(before.endswith(("'", '"')) and after.startswith(("'", '"'))),
            float(scheme or address or bool(NAME.search(name))),
            float(address or bool(PASSWORD.search(name))),
            float(len(WORD.findall(before)) + len(WORD.findall(after))),
            float(known),
            *[float(k in beside) for k in range(len(BESIDE))],
        ]


def _word_hashes(words: Iterable[str]) -> np.ndarray:
    """The hash of each word in lower case, as ``hash_words`` finds it in a text."""
    data = [w.lower().encode() for w in words]
    offsets = np.cumsum([0, *[len(w) + 1 for w in data]])
    return hash_words(np.frombuffer(b"".join(w + b" " for w in data), np.uint8), offsets, BY_SYMBOL)[0].view(np.int64)


def _texts_by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts that hold each word, summed up for some texts at a time."""
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch["text"]):
            hashes, at = hash_words(data, offsets, BY_SYMBOL)
            once = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
            words, counts = np.unique(np.concatenate(once), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def common_words(docs: DataFrame, most: int = 20_000) -> frozenset[int]:
    """Hashes of the words that most texts hold, at most ``most``, and of ``COMMON``. Words of a single text are not common."""
    counts = docs.select("text").mapInArrow(_texts_by_word, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    # A task picks the words; collected at once, the driver would get as many from every task.
    picked = counts.orderBy(F.desc("n"), "word").limit(most).repartition(1).select("word")
    return BUILT_IN | {r["word"] for r in picked.collect()}


#: Hashes of the words in ``COMMON``.
BUILT_IN = frozenset(_word_hashes(sorted(COMMON)).tolist())


def example_findings(common: Set[int], n: int = 6000, seed: int = 7) -> list[tuple[list[float], float]]:
    """(features, label) of candidates in ``n`` made-up lines, for want of reviewed findings.

    Secrets are random keys, and passwords that people think up, set to names of credentials or in
    addresses. The others are names of things, versions, dates, paths, sums and plain numbers,
    often set to names that end like those of credentials, such as a cache key or a token type."""
    rng, words = Random(seed), sorted(COMMON)
    word = lambda: rng.choice(words)
    run = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    hexadecimal, digits = "0123456789abcdef", "0123456789"
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + digits
    keys = [lambda: run(hexadecimal, 16, 64), lambda: run(letters, 12, 48), lambda: run(letters + "+/", 20, 60) + rng.choice(["", "=", "=="]), lambda: run(letters + "_-", 16, 44)]
    made_up = [lambda: word() + run(digits, 1, 4) + rng.choice(["", "!", "x", ".3"]), lambda: word() + word() + word(), lambda: run(letters, 8, 14), lambda: word().title() + rng.choice("!#_.-") + run(digits, 2, 4)]
    things = [
        lambda: "_".join([word(), word(), rng.choice(["v", "id", ""]) + run(digits, 1, 4)]),
        lambda: "-".join([word(), run(digits, 1, 3), word(), word()]),
        lambda: "_".join([word(), word(), "v" + run(digits, 1, 1), "20" + run(digits, 2, 2)]),
        lambda: f"{word()}_id{run(digits, 1, 2)}",
        lambda: f"{word()}/{word()}/{word()}_{run(digits, 2, 6)}",
        lambda: f"20{run(digits, 2, 2)}-0{run('123456789', 1, 1)}-1{run(digits, 1, 1)}T{run('01', 2, 2)}",
        lambda: word() + word().title() + run(digits, 1, 3),
        lambda: run(digits, 16, 19),
    ]
    secret_names = ["token", "api_key", "apiKey", "API_KEY", "secret", "client_secret", "access_token", "auth_token", "private_key", "credentials", "SECRET_KEY", "access_key"]
    password_names = ["password", "DB_PASSWORD", "passwd", "pwd", "passphrase", "user_password"]
    thing_names = ["cache_key", "primary_key", "sort_key", "foreign_key", "partition_key", "row_key", "key", "token", "page_token", "secret", "id", "name", "slug", "file", "commit", "order", "ref"]
    forms = ["{}={}", '{} = "{}"', "{}: {}", '"{}": "{}"', "{} = {}", "{}='{}'", "?{}={}&page=2"]
    found = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.3:
            line, value, label = rng.choice(forms), rng.choice(keys)(), 1.0
            line = line.format(rng.choice(secret_names + password_names), value)
        elif kind < 0.45:
            value, label = rng.choice(made_up)(), 1.0
            line = rng.choice(forms).format(rng.choice(password_names), value)
        elif kind < 0.5:
            value, label = rng.choice(keys + made_up)(), 1.0
            line = rng.choice([f"Authorization: Bearer {value}", f"Authorization: Basic {value}", f"{word()}://{word()}:{value}@{word()}.example"])
        elif kind < 0.8:
            value, label = rng.choice(things)(), 0.0
            line = rng.choice(forms).format(rng.choice([*thing_names, f"{word()}_key"]), value)
        elif kind < 0.95:
            value, label = rng.choice(things)(), 0.0
            line = f"{word()} {value}"
        else:  # sums of files and versions look like keys, but their names tell
            value, label = run(hexadecimal, 40, 40), 0.0
            line = rng.choice(["commit {}", "sha1: {}", "checksum={}", "digest: {}"]).format(value)
        text = " ".join([*(word() for _ in range(rng.randint(0, 9))), line, *(word() for _ in range(rng.randint(0, 9)))])
        found += [(features, label) for _, _, v, _, features in candidates_of(text, common) if v in value or value in v]
    return found


def find_candidates(docs: DataFrame, common: Set[int]) -> DataFrame:
    """Candidates in every row of ``docs`` (doc_id, text); null and empty texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *c) for row, text in enumerate(batch["text"]) for c in candidates_of(text.as_py() or "", common)]
            row, start, end, value, name, features = zip(*found) if found else [[]] * 6
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(at), batch["text_hash"].take(at), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(value, pa.string()), pa.array(name, pa.string())]
                + [pa.array([f[k] for f in features], pa.float64()) for k in range(len(FEATURES))],
                ["doc_id", "text_hash", "start", "end", "value", "name", *FEATURES],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, start long, `end` long, value string, name string, " + ", ".join(f"{f} double" for f in FEATURES)
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, schema)


def _vectors(candidates: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates)


def train(findings: DataFrame, max_rows: int = 20_000, trees: int = 60, depth: int = 10) -> RandomForestClassificationModel | None:
    """Fit the forest on labelled findings (the feature columns and ``label``).

    At most ``max_rows`` findings are used, drawn by a hash. Returns None if
    only one label occurs, as nothing can be told apart then.
    """
    sample = stored(findings.select("label", *FEATURES, F.xxhash64("label", *FEATURES).alias("pick")).orderBy("pick").limit(max_rows), "findings")
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="features", labelCol="label").fit(_vectors(sample))


def find_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Score the candidates in ``docs``: ``doc_id, text_hash, start, end, value, name, score, is_secret``.

    ``findings`` are labelled findings of earlier reviews in the columns of ``find_candidates``
    plus ``label``; without them the forest learns from ``example_findings``. It decides on every
    candidate but those of a known form, which are secrets. If the findings have only one
    label, a candidate counts as a secret if a credential name is set to it.
    Repeated rows have repeated findings; an empty table has none.
    """
    common = common_words(docs)
    candidates = stored(find_candidates(docs, common), "candidates")
    if findings is None:
        rows = [(label, *features) for features, label in example_findings(common)]
        findings = docs.sparkSession.createDataFrame(rows, ", ".join(f"{c} double" for c in ["label", *FEATURES]))
    model = train(findings)
    if model is None:
        scored = candidates.withColumn("score", F.col("named") * F.col("assigned"))
    else:
        scored = model.transform(_vectors(candidates)).withColumn("score", vector_to_array("probability")[1])
    scored = scored.withColumn("score", F.when(F.col("known") == 1, 1.0).otherwise(F.col("score")))
    return scored.select("doc_id", "text_hash", "start", "end", "value", "name", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, findings: DataFrame | None = None, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; no row is dropped.

    All other columns stay as they are; ``n_chars``, if there, is counted again for changed texts.
    """
    found = find_secrets(docs, findings).where("is_secret")
    longest_first = F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a))
    values = stored(found.groupBy("doc_id", "text_hash").agg(longest_first.alias("secret values")), "secrets")
    joined = join_by_text(docs, values, "left", "secret values")
    clean = F.aggregate("`secret values`", F.col("text"), lambda text, value: F.replace(text, value, F.lit(mark)))
    changed = F.col("`secret values`").isNotNull()
    joined = joined.withColumn("text", F.when(changed, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return joined.drop("secret values")


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All candidates in the documents with the judgement of the forest; values are given as a hash only."""
    found = find_secrets(read(spark, base_dir, "documents"))
    return found.select("doc_id", "start", "end", "name", F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")
