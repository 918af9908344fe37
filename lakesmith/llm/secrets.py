"""Secret scanning with a random forest that removes false positives.

Any long run of key-like characters is a candidate, and so is any value, however
short, that is assigned to a name such as ``password``.  A forest then judges
candidates by their length, how often and how unusually their characters
change, how much of them known word parts cover, whether they sit in a path,
and the words before them.  It is trained on findings whose format or place
settles what they are, so it can judge those that have neither, and on made-up
passwords, since few texts hold enough of them to learn from.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.llm.text import text_slices, worker_object

CANDIDATE = re.compile(r"(?<![\w+/-])[A-Za-z0-9+/_-]{16,}+={0,2}(?!\w)", re.ASCII)
#: Names whose value is a secret, as the last word before it.
_ASSIGNMENT = r"(?:password|passwd|pwd|secret|token|api_?key|access_?key|private_?key|credentials?)[\"']?\s*[:=]+>?\s*"
SECRET_NAME = re.compile(rf"(?i){_ASSIGNMENT}[\"']?$")
#: One of these is in every such name; looking for them first is much faster in ordinary texts.
_NAME_PARTS = ("password", "passwd", "pwd", "secret", "token", "key", "credential")
#: A value assigned to such a name: all between its quotes, or else up to a blank, a quote or the next field of an address.
ASSIGNED = re.compile(rf"""(?i)(?:{_ASSIGNMENT})+(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|["']?((?:[^\s"'&]|'(?=\w)|&(?!\w+=))+))""")
#: What stands for a value that is kept elsewhere: variables, placeholders, calls, names of secrets and constants.
REFERENCE = re.compile(r"\$?\{.*|\$\(.*|\$[A-Z_]+|<.*>?|%\w|\*+|[A-Za-z_]+(?:\.[A-Za-z_]+)*[(\[].*|(?:self|this|os|config|settings|args|env)\.[\w.]+"
                       r"|(?i:\w*(?:password|passwd|pwd|secret|token|key)|none|null|nil|true|false|str|string|bytes|undefined)")
#: Key formats of well-known issuers.
ISSUED_KEY = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
BEFORE = 40
SAMPLE_FINDINGS = 4000
TREES, DEPTH = 24, 8
MASK = "[SECRET]"


class FindingFeatures:
    """Numbers that describe candidates; what is usual in words is learned from harmless ones."""

    def __init__(self, harmless: list[str]):
        """Count the character pairs and four-letter parts of harmless candidates."""
        self._pairs = np.ones((128, 128))
        parts: dict[str, int] = {}
        for text in harmless:
            codes = np.frombuffer(text.lower().encode("ascii", "replace"), np.uint8)
            np.add.at(self._pairs, (codes[:-1], codes[1:]), 1)
            for i in range(len(text) - 3):
                part = text[i:i + 4].lower()
                parts[part] = parts.get(part, 0) + 1
        self._pairs = np.log(self._pairs / self._pairs.sum(axis=1, keepdims=True))
        self._dictionary = {p for p, n in parts.items() if n > 1 and p.isalpha()}

    def of(self, candidate: str, before: str) -> list[float]:
        codes = np.frombuffer(candidate.encode("ascii", "replace"), np.uint8)
        digit, upper = (codes >= 48) & (codes <= 57), (codes >= 65) & (codes <= 90)
        kind = digit + 2 * upper + 4 * ((codes >= 97) & (codes <= 122))
        lower = np.where(upper, codes + 32, codes)
        text, covered = candidate.lower(), np.zeros(len(candidate), bool)
        for i in range(len(text) - 3):
            if text[i:i + 4] in self._dictionary:
                covered[i:i + 4] = True
        words = before.split()
        steps = max(1, len(codes) - 1)
        return [len(codes), digit.mean(), upper.mean(), (kind[1:] != kind[:-1]).sum() / steps, self._pairs[lower[:-1], lower[1:]].sum() / steps,
                covered.mean(), len(set(text)) / len(text), text.count("/"), text.count("-") + text.count("_"),
                bool(SECRET_NAME.search(before)), before.endswith(("=", ":", '"', "'")), "://" in (words[-1] if words else ""),
                len(words[-1]) if words else 0, before.endswith(('"', "'")), candidate.isalpha(), bool(REFERENCE.fullmatch(candidate))]


class RandomForest:
    """Binary classification trees on bootstrap samples, each split choosing among a few random features."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 3):
        random = np.random.default_rng(seed)
        self._depth, self._trees = depth, []
        for _ in range(trees):
            chosen = random.integers(0, len(rows), len(rows))
            feature = np.zeros(2 ** depth - 1, np.int64)
            cut = np.full(2 ** depth - 1, np.inf)  # everything goes left until a split is found
            share = np.full(2 ** (depth + 1) - 1, labels.mean())
            self._grow(rows[chosen], labels[chosen], 0, feature, cut, share, random)
            self._trees.append((feature, cut, share))

    def _grow(self, rows, labels, node, feature, cut, share, random) -> None:
        """Split where the weighted Gini impurity falls most; a pure or deep node stays whole."""
        share[node] = labels.mean()
        if node >= len(feature):
            return
        if 0 < share[node] < 1:
            best = np.inf
            for f in random.choice(rows.shape[1], int(rows.shape[1] ** 0.5) + 1, replace=False):
                for at in np.unique(np.quantile(rows[:, f], np.linspace(0, 1, 18)[:-1])):
                    left = rows[:, f] <= at
                    n, ones = left.sum(), labels[left].sum()
                    m, others = len(left) - n, labels.sum() - ones
                    impurity = ones * (n - ones) / max(n, 1) + others * (m - others) / max(m, 1)
                    if m and n and impurity < best:
                        best, feature[node], cut[node] = impurity, f, at
        left = rows[:, feature[node]] <= cut[node]
        for side, child in ((left, 2 * node + 1), (~left, 2 * node + 2)):
            if side.any():
                self._grow(rows[side], labels[side], child, feature, cut, share, random)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The mean share of secrets in the leaves that each row falls into."""
        total = np.zeros(len(rows))
        for feature, cut, share in self._trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self._depth):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
            total += share[node]
        return total / len(self._trees)


def candidates(text: str) -> list[tuple[int, int, str]]:
    """Start and end of everything in a text that may be a secret, with the text before it; an assigned value may hold others."""
    found = {(m.start(), m.end()): text[max(0, m.start() - BEFORE):m.start()] for m in CANDIDATE.finditer(text)}
    lower = text.lower()
    for m in ASSIGNED.finditer(text) if any(part in lower for part in _NAME_PARTS) else ():
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:  # without quotes, what closes a sentence or a bracket is not part of the value
            end = start + len(m[3].rstrip(".,;)]}")) if m[3][0] not in "$<{" and "(" not in m[3] else end
        if end > start:
            found[start, end] = text[max(0, min(m.start(), start - BEFORE)):start]
    return [(start, end, before) for (start, end), before in sorted(found.items())]


def assigned_examples(count: int = 1500) -> list[tuple[str, str, bool]]:
    """Made-up findings after a secret's name: passwords as people choose them, and words and references, which are none."""
    random = np.random.default_rng(9)
    pick = lambda options: options[random.integers(len(options))]
    words = ("summer dragon monkey sunshine shadow master flower coffee winter orange sommer passwort schatz hallo berlin fussball "
             "soleil bonjour amour chocolat verano hola estrella futbol cat red sky admin welcome football").split()
    prose = "the is required must and for your invalid expired reset not a wird ist oder est pour una debe unknown missing field".split()
    references = ["${DB_PASSWORD}", "$TOKEN", "<password>", "{{ secret }}", "os.environ['KEY']", "getpass()", "None", "null", "self.token", "*****", "args.pwd", "string"]
    signs, every = "!.$@#%&*-_+?/:", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789!.$@#%&*-_+?/:"
    case = lambda word: pick([str.lower, str.lower, str.title, str.upper])(word)
    kinds = [
        lambda: case(pick(words)) + str(random.integers(10_000)) + pick(["", *signs]),
        lambda: case(pick(words)) + pick(signs) + case(pick(words)) + pick(["", str(random.integers(100))]),
        lambda: case(pick(words)).replace("a", "@").replace("o", "0").replace("s", "$") + pick(signs),
        lambda: "".join(pick(every) for _ in range(random.integers(4, 33))),
        lambda: str(random.integers(1000, 10 ** 9)),
    ]
    literal = [lambda: case(pick(words)), lambda: " ".join(pick(words) for _ in range(random.integers(2, 6)))]
    out = []
    for i in range(count):
        name = f"{pick(prose)} {pick(['', 'db_', 'my '])}{pick(['password', 'Password', 'passwd', 'pwd', 'secret', 'token', 'api_key'])}"
        quoted = name + pick([' = "', '="', ": '", '": "', "='"])
        out.append((pick(kinds)(), pick([quoted, name + pick(["=", " = ", ": ", ":"])]), True))
        out.append((pick(literal)(), quoted, True) if i % 3 == 0 else (case(pick(words)), name + "=", True) if i % 3 == 1 else
                   (pick(references), pick([quoted, name + "=", name + ": "]), False))
        out.append((pick(prose + words), name + pick([": ", ": ", " = "]), False))
        out.append((pick(references), pick([quoted, name + "=", name + ": "]), False))
    return out


class SecretModel:
    """Judges candidates; made from labelled findings (candidate, text before it, secret or not)."""

    def __init__(self, findings: list[tuple[str, str, bool]]):
        self._features = FindingFeatures([c for c, _, secret in findings if not secret])
        findings = findings + assigned_examples()
        labels = np.array([secret for *_, secret in findings], np.float64)
        self._forest = RandomForest(np.array([self._features.of(c, b) for c, b, _ in findings]), labels)

    def secrets(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and score of every candidate in a text that is judged a secret, without those inside another one."""
        # A word in ordinary case can be a secret only where a secret's name stands before it.
        found = [(a, b, before) for a, b, before in candidates(text)
                 if not ((c := text[a:b]).isalpha() and (c[1:].islower() or c.isupper())) or SECRET_NAME.search(before)]
        if not found:
            return []
        scores = self._forest.predict(np.array([self._features.of(text[a:b], before) for a, b, before in found]))
        out: list[tuple[int, int, float]] = []
        for (a, b, _), score in sorted(zip(found, scores.tolist(), strict=True), key=lambda x: (x[0][0], -x[0][1])):
            if score >= 0.5 and (not out or a >= out[-1][1]):
                out.append((a, b, score))
        return out


def settled_label(value: str, before: str) -> bool | None:
    """Whether a candidate is a secret, where its format or place settles that.

    Keys in an issuer's format and values assigned to a secret's name are
    secrets.  Words of letters alone, UUIDs, numbers, parts of addresses and
    references to a value kept elsewhere are not.  A word right after the sign
    or quote of such an assignment may be either.
    """
    if ISSUED_KEY.fullmatch(value):
        return True
    if SECRET_NAME.search(before):
        if REFERENCE.fullmatch(value):
            return False
        return True if not value.isalpha() else False if before[-1].isspace() else None
    if value.isalpha() or value.isdigit() or UUID.fullmatch(value) or "://" in before.rpartition(" ")[2]:
        return False
    return None


def fit_secret_model(documents: DataFrame, sample_findings: int = SAMPLE_FINDINGS) -> SecretModel:
    """Fit on the settled findings of all documents, at most ``sample_findings`` different ones of either kind.

    The sample is that with the smallest checksums; each task sends on no more
    than it could contribute.
    """
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: tuple[dict, dict] = {}, {}
        for batch in batches:
            for text in pc.fill_null(batch.column("text"), ""):
                text = text.as_py()
                for start, end, before in candidates(text):
                    finding = text[start:end], before
                    if (secret := settled_label(*finding)) is not None:
                        kept[secret][finding] = zlib.crc32("\n".join(finding).encode())
            for findings in kept:
                if len(findings) > sample_findings:
                    few = heapq.nsmallest(sample_findings, findings.items(), key=lambda x: (x[1], x[0]))
                    findings.clear()
                    findings.update(few)
        rows = [(*finding, secret, mark) for secret in (False, True) for finding, mark in kept[secret].items()]
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        kinds = (pa.string(), pa.string(), pa.bool_(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=["candidate", "before", "secret", "mark"])

    found = (documents.select(F.col("text").cast("string").alias("text"))
             .mapInArrow(smallest, "candidate string, before string, secret boolean, mark long").distinct())
    rank = F.row_number().over(Window.partitionBy("secret").orderBy("mark", "candidate", "before"))
    rows = found.withColumn("_n", rank).filter(F.col("_n") <= sample_findings).collect()
    return SecretModel(sorted((r["candidate"], r["before"], r["secret"]) for r in rows))


def _shared(spark: SparkSession, model: SecretModel):
    shared, name = spark.sparkContext.broadcast(model), uuid4().hex
    return lambda text: worker_object(name, lambda: shared.value).secrets(text)


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """One row for each secret: ``doc_id``, its place in the text in characters, score and SHA-256.

    The secret itself is not repeated.  Null and empty texts have none;
    repeated rows each report theirs; an empty table gives an empty result.
    """
    secrets = _shared(documents.sparkSession, model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                out = []
                for i, text in enumerate(pc.fill_null(part.column("text"), "")):
                    text = text.as_py()
                    out += [(i, a, b - a, s, hashlib.sha256(text[a:b].encode()).hexdigest()) for a, b, s in secrets(text)]
                row, start, length, score, digest = zip(*out, strict=True) if out else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(score, pa.float64()), pa.array(digest, pa.string())], names=["doc_id", "start", "length", "score", "sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, start long, length long, score double, sha256 string")


def mask_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """All documents with every secret in ``text`` replaced by a mark, and ``n_chars``, where present, counted anew."""
    secrets = _shared(documents.sparkSession, model)

    def masked(text: str | None) -> str | None:
        for start, end, _ in reversed(secrets(text)) if text else ():
            text = text[:start] + MASK + text[end:]
        return text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                at = part.schema.get_field_index("text")
                texts = pa.array([masked(t.as_py()) for t in part.column(at)], part.schema.field(at).type)
                yield part.set_column(at, part.schema.field(at), texts)

    out = documents.mapInArrow(run, documents.schema)
    if "n_chars" not in documents.columns:
        return out
    changed = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(F.col("n_chars"))
    return out.withColumn("n_chars", changed.cast(documents.schema["n_chars"].dataType))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the documents in ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return find_secrets(documents, fit_secret_model(documents))
