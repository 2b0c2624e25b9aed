"""Find credentials in texts: fixed patterns, and a linear-chain conditional random field beside them.

The field tags each token of a text as outside, begin or inside of a secret by
its shape, the words around it and what kind of file it stands in.  It learns
from a bounded sample in which the fixed patterns mark the secrets, and so finds
values of that kind where the patterns' own conditions don't hold.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

KINDS = ("assign", "access", "hex", "model")
MASK = "[SECRET]"
SAMPLE_DOCUMENTS = 4000
SAMPLE_CHARS = 20_000_000  # and at most this much text
FEATURES = 1 << 18  # rows of the table of weights, found by hash; the first is always zero
EPOCHS = 12
PIECE = 32  # tokens learned from in one go, given the tag before them
KEPT_STRINGS = 400_000
OUTSIDE, BEGIN, INSIDE = range(3)

_CUES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_SIGNS = bytes(104 if chr(b) in "0123456789abcdef" else 46 for b in range(256))
_TOKEN = re.compile(r"([A-Za-z0-9][A-Za-z0-9+/_=-]*)")
_WORD = re.compile(r"[A-Za-z]+")
_HEX_TOKEN = re.compile("[0-9a-f]+|[0-9A-F]+")
_SIGN_KINDS = {i: "a" if chr(i).islower() else "A" if chr(i).isupper() else "0" if chr(i).isdigit() else chr(i) for i in range(128)}

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns match: an assigned value of 6, an access key of 20, a hex string of 24 characters."""
    data = text.encode()
    found = []
    lower = data.lower()
    if any(cue in lower for cue in _CUES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if b"AKIA" in data:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"h" * 24 in data.translate(_HEX_SIGNS):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _shape(token: str) -> str:
    signs = set(token.translate(_SIGN_KINDS))
    if signs == {"0"}:
        return "digits"
    return ("hex" if _HEX_TOKEN.fullmatch(token) else "") + "".join(sorted(signs))


def _token_features(token: str) -> list[str]:
    """What a token says of itself, of the token after it and of the one before it."""
    words = _WORD.findall(token.lower()) or [""]
    return [f"shape {_shape(token)}", f"length {min(len(token) // 8, 8)}", f"word before {words[-1]}", f"word after {words[0]}"]


def _gap_features(gap: str) -> list[str]:
    """What the signs between two tokens say of the token after them and of the one before."""
    return [f"sign before {gap.rstrip()[-1:]}", f"sign after {gap[:1]}"]


def feature_row(name: str) -> int:
    """The row of a feature in the table of weights; few share one."""
    return xxhash.xxh3_64_intdigest(name) % (FEATURES - 1) + 1


class _Numbers(dict):
    """For each string met, the row of ``table`` with the numbers of its features."""

    def __init__(self, describe: Callable[[str], list[str]]) -> None:
        self.describe = describe
        self.table = np.zeros((1024, len(describe(""))), np.int32)

    def __missing__(self, text: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = [feature_row(f) for f in self.describe(text)]
        self[text] = row
        return row

    def of(self, texts: list[str]) -> np.ndarray:
        if len(self) > KEPT_STRINGS:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, texts), np.int64, len(texts))
        return self.table[rows]


class FeatureReader:
    """Turns texts into the numbers of their tokens' features; zero stands for none."""

    def __init__(self) -> None:
        self.tokens, self.gaps = _Numbers(_token_features), _Numbers(_gap_features)

    def read(self, text: str, parts: list[str]) -> np.ndarray:
        """One row per token; ``parts`` are gaps and tokens by turns."""
        tokens, gaps = self.tokens.of(parts[1::2]), self.gaps.of(parts[::2])
        rows = np.zeros((len(tokens), 8), np.int32)
        rows[:, 0] = feature_row("always")
        rows[:, 1] = feature_row(f"file {'{' in text}{';' in text}{'=' in text}")
        rows[:, 2:4] = tokens[:, :2]
        rows[1:, 4], rows[:-1, 5] = tokens[:-1, 2], tokens[1:, 3]
        rows[:, 6], rows[:, 7] = gaps[:-1, 0], gaps[1:, 1]
        return rows


def _bounds(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each token."""
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    return ends[:-1:2], ends[1::2]


def _summed(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per token the sum of its features' weights; column by column, which is faster than a sum over an axis."""
    return sum(weights[rows[..., k]] for k in range(rows.shape[-1]))


class SecretTagger:
    """Weights of the field: one per feature and tag, and one per pair of tags."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, 3), np.float32)
        self.steps = np.zeros((3, 3))
        self.allowed = np.zeros((3, 3))
        self.allowed[OUTSIDE, INSIDE] = -1e9
        self._reader: FeatureReader | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_reader": None}

    def _emissions(self, run: list[list[str]]) -> np.ndarray:
        return np.array([self.weights[[feature_row(f) for f in token]].sum(0) for token in run], float)

    def fit(self, rows: np.ndarray, truth: np.ndarray, epochs: int = EPOCHS) -> SecretTagger:
        """Climb the conditional likelihood of the tags, with steps that shrink per weight.

        ``rows`` hold each token's features by their place in the table of weights,
        and both they and the tags fill whole pieces.  Tokens are learned from in
        pieces, each given the tag before it.
        """
        n = len(truth) // PIECE
        before = np.append(OUTSIDE, truth[:-1])[::PIECE]
        x, y = rows.reshape(n, PIECE, -1), truth.reshape(n, PIECE)
        squares, step_squares = np.full(self.weights.shape, 1e-6, np.float32), np.full((3, 3), 1e-6)
        size, rng = min(max(n // 64, 1), 256), np.random.default_rng(0)
        order = rng.permutation(n)
        for _ in range(epochs):
            for low in rng.permutation(range(0, n, size)):
                some = order[low : low + size]
                places = x[some]
                wrong, change = self._gaps(_summed(self.weights, places).astype(float), y[some], before[some])
                step_squares += change**2
                self.steps += 0.3 * change / np.sqrt(step_squares)
                used, at = np.unique(places, return_inverse=True)
                up = np.stack([np.bincount(at.ravel(), np.repeat(wrong[..., tag].ravel(), places.shape[2]), len(used))
                               for tag in range(3)], 1)
                up[used == 0] = 0
                squares[used] += up**2
                self.weights[used] += 0.3 * up / np.sqrt(squares[used])
        return self

    def _gaps(self, emit: np.ndarray, truth: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far the expected tags, and pairs of tags, are from the true ones."""
        move = np.exp(self.steps + self.allowed)
        emit = np.exp(np.maximum(emit - emit.max(2, keepdims=True), -60))
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        now = move[before] * emit[:, 0]
        forward[:, 0] = now / now.sum(1, keepdims=True)
        for i in range(1, emit.shape[1]):
            now = forward[:, i - 1] @ move * emit[:, i]
            forward[:, i] = now / now.sum(1, keepdims=True)
        for i in range(emit.shape[1] - 2, -1, -1):
            now = (emit[:, i + 1] * backward[:, i + 1]) @ move.T
            backward[:, i] = now / now.sum(1, keepdims=True)
        likely = forward * backward
        wrong = np.eye(3)[truth] - likely / likely.sum(2, keepdims=True)
        pairs = forward[:, :-1, :, None] * move * (emit * backward)[:, 1:, None, :]
        change = -(pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))
        np.add.at(change, (truth[:, :-1], truth[:, 1:]), 1)
        np.add.at(change, before, wrong[:, 0])
        return wrong, change

    def tags(self, run: list[list[str]]) -> list[int]:
        """The likeliest tags, by Viterbi; without a decision, outside."""
        return self.decode(self._emissions(run)).tolist()

    def text_tags(self, text: str, parts: list[str]) -> np.ndarray:
        """The likeliest tags of all tokens of a text."""
        if self._reader is None:
            self._reader = FeatureReader()
        return self.decode(_summed(self.weights, self._reader.read(text, parts)))

    def _most_gained(self) -> tuple[float, float]:
        """The most that steps between tags can gain by a token not being outside.

        The second figure is for a next token inside, which would have to begin instead.
        """
        s = self.steps + self.allowed
        alone = max(s[a, t] - s[a, OUTSIDE] + more for a, t in product(range(3), (BEGIN, INSIDE))
                    for more in (0, *(s[t, b] - s[OUTSIDE, b] for b in (OUTSIDE, BEGIN))))
        followed = max(s[a, t] + s[t, INSIDE] - s[a, OUTSIDE] - s[OUTSIDE, BEGIN] + more
                       for a, t in product(range(3), (BEGIN, INSIDE)) for more in (0, *(s[INSIDE] - s[BEGIN])))
        return alone, followed

    def decode(self, emit: np.ndarray) -> np.ndarray:
        """Viterbi over the whole chain; it only has to walk where a token isn't outside beyond doubt."""
        steps, tags = self.steps + self.allowed, np.full(len(emit), OUTSIDE)
        alone, followed = self._most_gained()
        after = np.append(emit[1:, INSIDE] - emit[1:, BEGIN], -np.inf)
        doubt = np.flatnonzero(emit[:, OUTSIDE] - emit[:, BEGIN:].max(1) <= np.maximum(alone, followed + after))
        if not len(doubt):
            return tags
        for run in np.split(doubt, np.flatnonzero(np.diff(doubt) > 1) + 1):
            best, back = steps[OUTSIDE] + emit[run[0]], []
            for scores in emit[run[1:]]:
                ways = best[:, None] + steps
                back.append(ways.argmax(0))
                best = ways.max(0) + scores
            if run[-1] + 1 < len(emit):
                best = best + steps[:, OUTSIDE]
            tag = int(best.argmax())
            tags[run[-1]] = tag
            for place, choice in zip(run[-2::-1], reversed(back), strict=True):
                tags[place] = tag = int(choice[tag])
        return tags


def find_secrets(text: str, tagger: SecretTagger) -> list[Span]:
    """All spans by start, then kind; the field's own don't overlap those of the patterns."""
    base = pattern_spans(text)
    parts = _TOKEN.split(text)
    tags = tagger.text_tags(text, parts)
    found = []
    if tags.any():
        starts, ends = _bounds(parts)
        for i in np.flatnonzero(tags == BEGIN).tolist():
            last = i
            while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                last += 1
            start = int(starts[i])
            while start and text[start - 1] in "+/_-":
                start -= 1
            found.append(("model", start, int(ends[last])))
    added = [f for f in found if not any(s < f[2] and f[1] < e for _, s, e in base)]
    return sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))


def pattern_tags(text: str, parts: list[str]) -> np.ndarray:
    """Tags of the text's tokens by what the patterns find."""
    tags = np.full(len(parts) // 2, OUTSIDE, np.int8)
    starts, ends = _bounds(parts)
    for kind, start, end in pattern_spans(text):
        if kind == "assign":  # the name before the value is no secret
            start = _ASSIGN.match(text, start).start(1)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
        if low < high and not tags[low:high].any():
            tags[low], tags[low + 1 : high] = BEGIN, INSIDE
    return tags


def learn_secrets(texts: list[str]) -> SecretTagger:
    """Fit a tagger to texts whose secrets are those that the patterns find."""
    reader, sizes = FeatureReader(), [len(_TOKEN.findall(text)) for text in texts]
    whole = -(-sum(sizes) // PIECE) * PIECE
    rows, truth = np.zeros((whole, 8), np.int32), np.zeros(whole, np.int8)
    at = 0
    for text, size in zip(texts, sizes, strict=True):
        parts = _TOKEN.split(text)
        rows[at : at + size], truth[at : at + size] = reader.read(text, parts), pattern_tags(text, parts)
        at += size
    return SecretTagger().fit(rows, truth)


def fit_tagger(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> SecretTagger:
    """Learn from at most ``sample`` texts of ``chars`` characters in all, picked by the hash of their ids.

    One task learns from the sample, and only the weights come back.
    """
    key = [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")]
    picked = (documents.filter("doc_id is not null and text is not null").select(*key, F.length("text").alias("size")).distinct()
              .withColumn("pick", F.xxhash64("doc_id")).orderBy("pick", "doc_id", "text_hash").limit(sample))
    so_far = F.sum("size").over(Window.orderBy("pick", "doc_id", "text_hash"))  # over the sample alone
    picked = stored(picked.withColumn("so_far", so_far).filter(F.col("so_far") <= chars).select(
        F.col("doc_id").alias("picked_id"), F.col("text_hash").alias("picked_text")), "sample-ids")
    texts = documents.select(*key, F.col("text").cast("string").alias("text")).join(
        picked, (F.col("doc_id") == F.col("picked_id")) & (F.col("text_hash") == F.col("picked_text")), "left_semi")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)})
        tagger = learn_secrets([text for _, text in rows])
        yield pa.RecordBatch.from_pydict({"weights": [tagger.weights.tobytes()], "steps": [tagger.steps.tobytes()]})

    learned = texts.select("doc_id", "text").repartition(1).mapInArrow(learn, "weights binary, steps binary").first()
    tagger = SecretTagger()
    if learned is not None:
        tagger.weights = np.frombuffer(learned.weights, np.float32).reshape(FEATURES, 3)
        tagger.steps = np.frombuffer(learned.steps).reshape(3, 3)
    return tagger


def secret_spans(documents: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Per document the secrets in its whole text, as counts and as spans in code points.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null or empty text has no spans; repeated rows are searched alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    joined = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_secrets(text.as_py() or "", shared.value)
                base = [s for s in spans if s[0] != "model"]
                rows.append((*(sum(s[0] == kind for s in base) for kind in KINDS[:3]),
                             hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            columns, types = list(zip(*rows, strict=True)) or [[]] * 5, [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def masked(text: str, tagger: SecretTagger) -> str:
    """The text with each secret, or run of overlapping ones, replaced by a mark."""
    out, end = [], 0
    for _, start, stop in find_secrets(text, tagger):
        if start >= end:
            out += [text[end:start], MASK]
        end = max(end, stop)
    return "".join(out) + text[end:]


def mask_secrets(documents: DataFrame, tagger: SecretTagger) -> DataFrame:
    """All documents, with the secrets in ``text`` replaced; null texts stay null."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([text and masked(text, shared.value) for text in texts.to_pylist()], pa.string())

    return documents.withColumn("text", mask(F.col("text").cast("string")))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    documents = read_table(spark, folder, "documents")
    return secret_spans(documents, fit_tagger(documents))
