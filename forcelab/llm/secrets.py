"""Secret scans: fixed patterns, and character models that tell random strings from ordinary names.

The patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. For other long strings, two first-order Markov models
over characters, one of random strings and one of ordinary identifiers, are
compared by their log-likelihood ratio. Both are trained from labelled samples.
"""

from __future__ import annotations

import hashlib
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forcelab.llm.text_arrays import TextBlock, add_columns, byte_set

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX, MIN_RANDOM = 12, 18, 16, 20
KINDS = ("assign", "access", "hex", "random")

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
HEX, KEY = byte_set("0123456789abcdef"), byte_set(KEY_CHARACTERS)
#: Class of each byte in the character models; 0 stands for any other character.
CLASSES = np.zeros(256, np.int64)
CLASSES[list(KEY_CHARACTERS.encode())] = np.arange(1, len(KEY_CHARACTERS) + 1)
N_CLASSES = len(KEY_CHARACTERS) + 1

#: Kind of each class: other, lower case, upper case, digit, sign. Pairs seldom seen are judged by the kinds of their characters.
KIND_OF = np.array([0] + [1 + next(k for k, group in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-")) if c in group)
                          for c in KEY_CHARACTERS])
#: Weight of the kinds, in transitions seen.
KIND_WEIGHT = 50

#: Natural-log units per character by which the random model must win at least.
MIN_RATIO = 1.4
#: Share of held-out ordinary names that may score above the limit.
MAX_FALSE = 0.002
#: Documents from which labelled samples are taken, and strings of each kind and characters of each string from a document.
SAMPLE_DOCS, SAMPLE_STRINGS, SAMPLE_CHARS = 2000, 40, 100

FIELDS = [T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS] + [
    T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType()),
    T.StructField("redacted_text", T.StringType())]


@dataclass
class CharacterModels:
    """Per pair of neighbouring characters, the log-likelihood ratio of random strings to ordinary names."""

    ratios: np.ndarray
    min_ratio: float = MIN_RATIO

    @classmethod
    def train(cls, random: list[str], ordinary: list[str]) -> CharacterModels:
        """Transition frequencies of both classes, smoothed by those between kinds of characters.

        A tenth of the ordinary names is held out to set the limit above which a string counts as random.
        """
        logs, held_out = [], ordinary[::10]
        for samples in (random, [name for i, name in enumerate(ordinary) if i % 10]):
            counts = np.zeros((N_CLASSES, N_CLASSES))
            for sample in samples:
                c = CLASSES[np.frombuffer(sample.encode(), np.uint8)]
                np.add.at(counts, (c[:-1], c[1:]), 1)
            member = np.eye(KIND_OF.max() + 1)[KIND_OF]
            kinds = member.T @ counts @ member + 1
            spread = kinds / kinds.sum(axis=1, keepdims=True) / member.sum(axis=0)
            counts += KIND_WEIGHT * spread[KIND_OF][:, KIND_OF]
            logs.append(np.log(counts / counts.sum(axis=1, keepdims=True)))
        models = cls(logs[0] - logs[1])
        if held_out:
            models.min_ratio = max(MIN_RATIO, float(np.quantile([models.score(name) for name in held_out], 1 - MAX_FALSE)))
        return models

    def score(self, sample: str) -> float:
        """Mean log-likelihood ratio per transition; above 0, the random model fits better."""
        c = CLASSES[np.frombuffer(sample.encode(), np.uint8)]
        return float(self.ratios[c[:-1], c[1:]].mean()) if len(c) > 1 else 0.0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the fixed patterns in a text, hexadecimal strings left out."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED] if ":" in text or "=" in text else []
    return found + [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= MIN_ACCESS]


def scan(models: CharacterModels, min_ratio: float, texts: pa.Array) -> list[pa.Array]:
    """The columns of ``FIELDS`` for a block of whole texts."""
    block = TextBlock.of(texts)
    starts_before = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    spans: dict[int, list[tuple[int, int, int]]] = {}
    for i in np.flatnonzero(pc.match_substring_regex(texts, "[:=]|AKIA").to_numpy(zero_copy_only=False)):
        if found := pattern_spans(texts[i].as_py()):
            spans[i] = found
    classes = CLASSES[block.data]
    gains = np.zeros(len(classes) + 1)
    np.cumsum(models.ratios[classes[:-1], classes[1:]], out=gains[2:]) if len(classes) > 1 else None
    for kind, inside, least in ((2, HEX, MIN_HEX), (3, KEY, MIN_RANDOM)):
        runs = block.runs(inside)
        long = runs.ends - runs.starts >= least
        if kind == 3:
            transitions = np.maximum(runs.ends - runs.starts - 1, 1)
            long &= gains[runs.ends] - gains[np.minimum(runs.starts + 1, len(gains) - 1)] > min_ratio * transitions
        for doc, start, end in zip(runs.docs[long], runs.starts[long], runs.ends[long]):
            base = starts_before[block.offsets[doc]]
            span = int(starts_before[start] - base), kind, int(starts_before[end] - base)
            known = spans.setdefault(doc, [])
            if kind == 2 or not any(s < span[2] and span[0] < e for s, _, e in known):
                known.append(span)

    nothing = hashlib.sha256(b"").hexdigest()
    counts = np.zeros((len(KINDS), len(texts)), np.int64)
    digests, listed = [nothing] * len(texts), [""] * len(texts)
    redacted = texts.to_pylist() if spans else texts
    for i, found in spans.items():
        found.sort()
        for _, kind, _ in found:
            counts[kind, i] += 1
        names = [(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in found]
        listed[i] = ",".join(name for _, name in names)
        digests[i] = hashlib.sha256(",".join(name for kind, name in names if kind < 3).encode()).hexdigest()
        redacted[i] = redact(redacted[i], found)
    return [*(pa.array(c) for c in counts), pa.array(digests, pa.string()), pa.array(listed, pa.string()),
            pa.array(redacted, pa.string()) if spans else texts]


def redact(text: str, spans: list[tuple[int, int, int]], mask: str = "[secret]") -> str:
    """The text with every span, in ascending order, replaced by ``mask``; overlapping spans by one."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def document_samples(body: str) -> tuple[list[str], list[str]]:
    """Strings of a text that the fixed patterns find, and ordinary names put together from its neighbouring words."""
    values = [m[2] for m in ASSIGNMENT.finditer(body) if len(m[2]) >= MIN_ASSIGNED]
    values += [m[0] for m in ACCESS_KEY.finditer(body) if len(m[0]) >= MIN_ACCESS] + re.findall(r"(?<![A-Za-z0-9])[0-9a-f]{16,}(?![A-Za-z0-9])", body)
    words = [w for w in re.findall(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{2,20}(?![A-Za-z0-9+/_=-])", body) if not any(w in v for v in values)]
    names = []
    for i in range(0, len(words) - 3, max(4, len(words) // SAMPLE_STRINGS)):
        parts = [w.lower() for w in words[i:i + 4]]
        shapes = (parts[0] + "".join(map(str.title, parts[1:])), "_".join(parts), "-".join(parts), "/".join(parts), "".join(map(str.title, parts)),
                  "_".join(parts).upper(), f"{parts[0]}-{parts[1]}-20{i % 30:02d}-{i % 12 + 1:02d}-{i % 28 + 1:02d}", f"{parts[0]}_{parts[1]}_v{i % 10}")
        names.append(shapes[len(names) % len(shapes)])
    return values[:SAMPLE_STRINGS], names[:SAMPLE_STRINGS]


def random_strings(like: int, seed: int = 5) -> list[str]:
    """``like`` random strings over each alphabet that keys are written in."""
    draw = np.random.default_rng(seed)
    alphabets = (KEY_CHARACTERS[:62], KEY_CHARACTERS[:64], string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, "0123456789abcdef")
    return ["".join(draw.choice(list(letters), int(draw.integers(MIN_RANDOM, 44)))) for letters in alphabets for _ in range(like)]


def labelled_samples(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", n_docs: int = SAMPLE_DOCS) -> tuple[list[str], list[str]]:
    """Random strings and ordinary names, the latter from ``n_docs`` documents chosen by a hash of their ids.

    Strings that the fixed patterns find are labelled random, beside generated
    ones over the usual alphabets; neighbouring words put together as in
    programs, paths and dated names are labelled ordinary. Tasks take the
    samples out of the texts; only they are collected.
    """
    ids = docs.select(doc_id).orderBy(F.xxhash64(doc_id), doc_id).limit(n_docs).collect()
    chosen = docs.filter(F.col(doc_id).isin([r[0] for r in ids if r[0] is not None])).select(F.col(text).alias("text"))

    def take(batches):
        for batch in batches:
            for body in batch.column(0).to_pylist():
                rows = [(kind, s[:SAMPLE_CHARS]) for kind, found in zip((True, False), document_samples(body or "")) for s in found]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.bool_()), pa.array([r[1] for r in rows], pa.string())], names=["random", "sample"])

    rows = chosen.mapInArrow(take, "random boolean, sample string").limit(2 * SAMPLE_STRINGS * n_docs).collect()
    return [r.sample for r in rows if r.random] + random_strings(400), [r.sample for r in rows if not r.random]


def find_secrets(docs: DataFrame, models: CharacterModels, text: str = "text", min_ratio: float | None = None) -> DataFrame:
    """``docs`` with the number of secrets per kind, their spans and ``redacted_text``.

    A span is ``kind:start:end`` in code points, end exclusive; spans are sorted
    by start. The models only add spans, where no pattern matches and the score
    exceeds ``min_ratio``, by default the limit set in training. Null and empty
    texts hold nothing, repeated rows the same, an empty table gives an empty one. Columns of the same names are replaced.
    """
    return add_columns(docs, text, FIELDS, lambda texts: scan(models, models.min_ratio if min_ratio is None else min_ratio, texts))
