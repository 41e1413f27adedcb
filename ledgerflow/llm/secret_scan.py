"""Secrets in texts: fixed patterns, and a character network for the rest.

Three patterns always count: assignments to password-like names, cloud access
keys and long hex strings. Every other run of characters that could be a key is
judged by a small convolutional network that sees the run and its surroundings.
The network is trained on labelled findings of the corpus and on drawn examples, so
that it knows kinds of keys that the patterns miss, in a corpus of any size. Its
scores are calibrated on findings it has not seen, and its threshold keeps a given
recall there.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import small
from ledgerflow.session import checkpointed

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIN_VALUE = 12
# Numbers, paths, addresses and identifiers: words and short numbers, joined by marks.
HARMLESS = re.compile(r"[+/_=-]*(?>(?:\d{1,8}|[A-Z]{1,12}\d{0,3}|(?:[A-Z]?[a-z]{2,15}){1,4}\d{0,4}|[a-z]\d{0,4})(?:[+/_=-]+|\Z))+|\d+")

CONTEXT = 24  # characters seen on either side of a candidate
WINDOW = 96  # characters the network sees at once; longer candidates have several windows
WIDTH, FILTERS = 5, 24
RECALL = 0.95  # share of held-out secrets that the threshold must keep
SAMPLE = 4000  # most labelled findings used for training
DRAWN = 3000  # examples drawn besides
LEAST = 40  # fewest findings of either label that a network is trained on


def _char_classes() -> np.ndarray:
    """Class of each ASCII character: kinds of letters and digits, and single marks."""
    table = np.full(128, 1, np.uint8)
    for k, group in enumerate(("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r", *"+/_.=-:\"'"), 2):
        table[[ord(c) for c in group]] = k
    return table


_CLASSES = _char_classes()
_N = int(_CLASSES.max()) + 1


def windows(text: str, start: int, end: int) -> np.ndarray:
    """Character codes of a candidate and its context; characters inside it count apart.

    One row per window. Windows overlap by half, and together they show the whole run.
    """
    first = max(0, start - CONTEXT)
    codes = _CLASSES[np.frombuffer(text[first : end + CONTEXT].encode("ascii", "replace"), np.uint8)]
    codes[start - first : end - first] += _N
    codes = np.pad(codes, (0, max(0, WINDOW - len(codes))))
    last = len(codes) - WINDOW
    return np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[np.minimum(np.arange(0, last + WINDOW // 2, WINDOW // 2), last)]


@dataclass
class Network:
    """One convolution, largest value per filter, logistic output."""

    filters: np.ndarray  # (WIDTH, codes, FILTERS)
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = codes.shape[1] - WIDTH + 1
        sums = sum(self.filters[k][codes[:, k : k + n]] for k in range(WIDTH))
        at = sums.argmax(axis=1)
        return np.maximum(np.take_along_axis(sums, at[:, None, :], 1)[:, 0], 0), at

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self.pooled(codes[i : i + 512])[0] @ self.weights + self.bias for i in range(0, len(codes), 512)]
        return np.concatenate([*parts, np.zeros(0)])

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability of being a secret."""
        return _logistic(self.slope * self.logits(codes) + self.shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(codes: np.ndarray, labels: np.ndarray, seed: int = 7) -> Network | None:
    """Fit on three quarters of the findings; calibrate and set the threshold on the rest.

    ``None`` when either label has fewer than :data:`LEAST` findings.
    """
    if min(labels.sum(), (~labels).sum()) < LEAST:
        return None
    rng = np.random.default_rng(seed)
    held = rng.permutation(len(codes)) % 4 == 0
    net = Network(rng.normal(0, 0.1, (WIDTH, 2 * _N, FILTERS)), rng.normal(0, 0.3, FILTERS), 0.0)
    seen, truth = codes[~held], labels[~held].astype(float)
    weight = np.where(truth > 0, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    squares = [np.full_like(net.filters, 1e-8), np.full_like(net.weights, 1e-8)]
    for _ in range(12):
        for batch in np.array_split(rng.permutation(len(seen)), max(1, len(seen) // 64)):
            pooled, at = net.pooled(seen[batch])
            error = (_logistic(pooled @ net.weights + net.bias) - truth[batch]) * weight[batch] / len(batch)
            back = error[:, None] * net.weights * (pooled > 0)
            grads = [np.zeros_like(net.filters), pooled.T @ error]
            for k in range(WIDTH):
                np.add.at(grads[0][k], (np.take_along_axis(seen[batch], at + k, 1), np.arange(FILTERS)), back)
            for value, grad, square in zip((net.filters, net.weights), grads, squares, strict=True):
                square += 0.1 * (grad**2 - square)
                value -= 0.02 * grad / np.sqrt(square + 1e-8)
            net.bias -= 0.1 * error.sum()
    raw, secret = net.logits(codes[held]), labels[held]
    # Logistic calibration by Newton steps; smoothed targets keep it finite when the labels separate.
    target = np.where(secret, (secret.sum() + 1) / (secret.sum() + 2), 1 / ((~secret).sum() + 2))
    x, fit = np.stack([raw, np.ones_like(raw)]), np.array([0.0, 0.0])
    for _ in range(25):
        p = _logistic(fit @ x)
        curve = (x * p * (1 - p)) @ x.T + 1e-6 * np.eye(2)
        fit += np.linalg.solve(curve, x @ (target - p) - 1e-6 * fit)
    net.slope, net.shift = fit
    scores = net.scores(codes[held])
    # As few false findings as possible, but never fewer secrets than the recall asks for.
    clear = np.nextafter(scores[~secret].max(initial=0.5), 1)
    net.threshold = float(min(clear, np.quantile(scores[secret], 1 - RECALL))) if secret.any() else float(clear)
    return net


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the pattern findings."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return spans + [(*m.span(), "hex") for m in HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 16 or more key characters."""
    return [m.span() for m in CANDIDATE.finditer(text)]


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


_WORDS = (
    "account address article backup batch build cache client cloud config content customer data default document domain download error event export file "
    "final first folder group guide handler history image import index input invoice item key language library list local log main manager message model "
    "module network number order output package page project query report request response result sample schema season server service session source static "
    "status storage summary system table template test text theme type update upload user value version video web window year bericht daten ergebnis "
    "fichier informe nouvelle zeitung"
).split()
_LETTERS = string.ascii_letters + string.digits
_KEY_LETTERS = (_LETTERS, _LETTERS, string.ascii_letters, _LETTERS + "_-", _LETTERS + "+/", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, "0123456789ABCDEF")
_PREFIXES = ("", "", "", "", "ghp_", "sk_live_", "xoxb-", "glpat-", "npm_", "hf_", "AIza", "eyJ")
_AROUND = ((" ", " "), (" ", ". "), ('"', '"'), ("'", "',"), (": ", "\n"), ("=", "&"), ("(", ")"), ("Bearer ", "\n"), ("\n", "\n"))


def _drawn_run(rng: random.Random, secret: bool) -> str:
    if secret:
        return rng.choice(_PREFIXES) + "".join(rng.choices(rng.choice(_KEY_LETTERS), k=rng.randint(20, 64))) + rng.choice(("", "", "", "=", "=="))
    if rng.random() < 0.1:
        return str(rng.randrange(10**15, 10 ** rng.randint(16, 24)))
    mark, style = rng.choice("-_/-_/="), rng.choice((str, str, str.upper, str.title))
    run = rng.choice(("", "", "/"))
    while len(run) < 16 or rng.random() < 0.6:
        number = str(rng.randrange(10 ** rng.randint(1, 4))) if rng.random() < 0.3 else ""
        run += style(rng.choice(_WORDS)) + rng.choice(("", mark)) * bool(number) + number + mark
    return run[:-1]


def drawn_examples(count: int = DRAWN) -> tuple[np.ndarray, np.ndarray]:
    """Random keys and harmless runs in the same surroundings, as codes, and which are keys."""
    rng, codes, secret = random.Random(11), [], []
    for k in range(count):
        run, (before, after) = _drawn_run(rng, k % 2 == 0), rng.choice(_AROUND)
        left, right = (" ".join(rng.choices(_WORDS, k=rng.choice((0, 4, 4)))) for _ in range(2))
        start = len(left + before)
        codes.append(windows(left + before + run + after + right, start, start + len(run)))
        secret += [k % 2 == 0] * len(codes[-1])
    return np.concatenate(codes), np.array(secret)


def _labelled(text: str) -> Iterator[tuple[bool, np.ndarray]]:
    """Windows of a text's labelled candidates. What gave a secret away, the name before it, is left out of its codes."""
    found = candidates(text)
    spans = fixed_spans(text) if found else []
    for start, end in found:
        own = [(a, kind) for a, b, kind in spans if a < end and start < b]
        if HARMLESS.fullmatch(text, start, end):
            if not any(kind in ("assign", "access") for _, kind in own):
                yield False, windows(text, start, end)
        elif any(kind == "access" for _, kind in own):
            yield True, windows(text, start, end)
        elif names := [a for a, kind in own if kind == "assign"]:
            before, after = text[max(0, min(names) - CONTEXT) : min(names)], text[end : end + CONTEXT + 1].lstrip("\"'")
            run = text[start:end]
            if "=" in run and min(names) >= start:  # the name is in the run itself
                run = run.split("=", 1)[1]
            yield True, windows(before + run + after, len(before), len(before + run))


def labelled_findings(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Labelled candidates as codes, and which are secrets: up to :data:`SAMPLE` of
    ``docs``, and :func:`drawn_examples`.

    A candidate inside an assignment or an access key is a secret; a number, path,
    address or identifier outside them is not. All others have no label, since keys
    that no pattern knows are among them. The findings with the smallest hashes are
    taken, half of each label.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [(secret, codes.tobytes()) for text in batch.column("text").to_pylist() for secret, shown in _labelled(text or "") for codes in shown]
            rows = [(secret, int.from_bytes(hashlib.blake2b(codes, digest_size=7).digest()), codes) for secret, codes in found]
            yield pa.RecordBatch.from_pylist([dict(zip(("secret", "rank", "codes"), r, strict=True)) for r in rows], schema)

    schema = pa.schema([("secret", pa.bool_()), ("rank", pa.int64()), ("codes", pa.binary())])
    found = checkpointed(docs.select("text").mapInArrow(run, "secret boolean, rank long, codes binary").dropDuplicates(["rank"]))
    rows = [r for secret in (True, False) for r in found.filter(F.col("secret") == secret).orderBy("rank").limit(SAMPLE // 2).collect()]
    codes = np.array([np.frombuffer(r["codes"], np.uint8) for r in rows], np.uint8).reshape(-1, WINDOW)
    drawn, secret = drawn_examples()
    return np.concatenate([codes, drawn]), np.concatenate([np.array([r["secret"] for r in rows], bool), secret])


def scan_secrets(docs: DataFrame, network: Network | None) -> DataFrame:
    """Secrets of every document (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_assign``, ``n_access``, ``n_hex`` and ``n_model``;
    ``fixed_spans`` and ``spans`` as ``kind:start:end`` joined by commas, in code
    points with the end exclusive, ordered by start. ``spans`` also holds what the
    network found outside the patterns (nothing without one). A null text is
    empty. Every row gets a row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found, open_runs, codes = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found.append(fixed_spans(text or ""))
                for start, end in candidates(text or "") if network else ():
                    if not any(a < end and start < b for a, b, _ in found[-1]):
                        open_runs.append((row, start, end))
                        codes.append(windows(text, start, end))
            listed = [_listed(spans) for spans in found]
            if codes:
                first = np.cumsum([0, *map(len, codes[:-1])])
                secret = np.maximum.reduceat(network.scores(np.concatenate(codes)), first) >= network.threshold
                for (row, start, end), yes in zip(open_runs, secret, strict=True):
                    if yes:
                        found[row].append((start, end, "model"))
            counts = [pa.array([sum(s[2] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(listed, pa.string()), pa.array([_listed(spans) for spans in found], pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "fixed_spans", "spans"],
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_model long, fixed_spans string, spans string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
