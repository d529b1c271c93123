"""Find credentials in text: fixed rules, and a character network for what they miss.

One pass over the texts collects the rules' findings and every other string that could be a
credential, with the characters around it: long ones with a digit, and any value that stands
where credentials do.  A small convolutional network, trained on all findings and on all
candidates that do not look like secrets, then judges each candidate.  Its threshold is the
highest one that still finds the wanted share of held-out secrets.

Training runs in rounds.  In each, every task trains the network on its own share of the
examples, and the mean of the tasks' weights starts the next round.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinvar.llm.common import stored, text_of

# Pattern, the group to measure and the fewest characters it needs.
RULES = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LEARNT = "model"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
DIGIT = re.compile(r"[0-9]")
# A value after the name of a credential, or a token after "Bearer".
NAMED = re.compile(r"""(?i:\b(?:pwd|pass|passwd|password|passphrase|passcode|pin|secret|token|(?:api|access|secret)[_-]?key|auth|"""
                   r"""authorization|credentials?)["']?\x20*[:=]\x20*(?:(?:bearer|basic)\x20+)?)["']?[^\s"'<>,;]{4,}|"""
                   r"""(?i:\bbearer\x20+)[A-Za-z0-9._~+/=-]{12,}""", re.ASCII)
SWITCH = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
KEY_SWITCHES = 3  # between letters and digits, from which a string looks like a key
CONTEXT = 24
LEAST_RECALL = 0.98
ROUNDS = 8
EXAMPLES_PER_TASK = 10_000


def rule_findings(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything the rules find, leftmost and non-overlapping per kind."""
    return [(kind, found.start(), found.end()) for kind, (pattern, group, least) in RULES.items()
            for found in pattern.finditer(text) if len(found[group]) >= least]


def other_candidates(text: str, findings: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Named values and long strings with a digit, where no finding and no other candidate touches them."""
    def untouched(found: re.Match, taken: list[tuple[str, int, int]]) -> bool:
        return not any(start < found.end() and found.start() < end for _, start, end in taken)

    named = [(LEARNT, found.start(), found.end()) for found in NAMED.finditer(text) if untouched(found, findings)]
    taken = findings + named
    return named + [(LEARNT, found.start(), found.end()) for found in CANDIDATE.finditer(text)
                    if DIGIT.search(found[0]) and untouched(found, taken)]


def looks_secret(value: str) -> bool:
    """Whether a candidate is too likely a secret to serve as an example of other text."""
    return bool(NAMED.match(value)) or len(SWITCH.findall(value)) >= KEY_SWITCHES


class CharacterNetwork:
    """Embedding, one convolution, the maximum over all positions and a logistic unit."""

    WIDTH, DIMENSIONS, FILTERS = 5, 8, 24
    LARGEST = 20.0  # logit
    CHARACTERS, PIECE = 32_768, 4_096  # encoded together, and convolved at once

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = {
            "embed": draw.normal(0, 0.5, (130, self.DIMENSIONS)),
            "filter": draw.normal(0, 0.2, (self.WIDTH * (self.DIMENSIONS + 1), self.FILTERS)),
            "bias": np.zeros(self.FILTERS), "out": draw.normal(0, 0.3, self.FILTERS), "shift": np.zeros(1)}
        self.scale, self.offset, self.threshold = 1.0, 0.0, 0.5

    def _encode(self, windows: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Character codes and whether each lies in the candidate; 129 pads to the longest."""
        width = max(self.WIDTH, *(len(text) for text, _, _ in windows))
        codes, inside = np.full((len(windows), width), 129, np.uint8), np.zeros((len(windows), width), np.float32)
        for i, (text, start, end) in enumerate(windows):
            codes[i, :len(text)] = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), 128)
            inside[i, start:end] = 1
        return codes, inside

    def _pooled(self, codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text and filter the place of the greatest response and that response, at least 0."""
        taps = self.weights["filter"].reshape(self.WIDTH, self.DIMENSIONS + 1, self.FILTERS)
        of_code = (self.weights["embed"] @ taps[:, :-1]).astype(np.float32)  # offset by code by filter
        within = taps[:, -1].astype(np.float32)
        places = codes.shape[1] - self.WIDTH + 1
        best, top = np.zeros((len(codes), self.FILTERS), int), np.full((len(codes), self.FILTERS), -np.inf)
        for start in range(0, places, self.PIECE):
            end = min(places, start + self.PIECE)
            heights = sum(of_code[i][codes[:, start + i:end + i]] + inside[:, start + i:end + i, None] * within[i]
                          for i in range(self.WIDTH))
            at = heights.argmax(axis=1)
            height = np.take_along_axis(heights, at[:, None], axis=1)[:, 0]
            best, top = np.where(height > top, start + at, best), np.maximum(top, height)
        return best, np.maximum(top + self.weights["bias"], 0)

    def _by_length(self, windows: list[tuple[str, int, int]]) -> Iterator[list[int]]:
        """Places of windows that are encoded together, so that one long string pads no others."""
        together, order = [], sorted(range(len(windows)), key=lambda i: len(windows[i][0]))
        for i in order:
            if together and (len(together) + 1) * len(windows[i][0]) > self.CHARACTERS:
                yield together
                together = []
            together.append(i)
        if together:
            yield together

    def logits(self, windows: list[tuple[str, int, int]]) -> np.ndarray:
        """The network's output before calibration."""
        found = np.zeros(len(windows))
        for part in self._by_length(windows):
            _, pooled = self._pooled(*self._encode([windows[i] for i in part]))
            found[part] = pooled @ self.weights["out"] + self.weights["shift"][0]
        return np.clip(found, -self.LARGEST, self.LARGEST)

    def _calibrated(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.offset, -30, 30)))

    def scores(self, windows: list[tuple[str, int, int]]) -> np.ndarray:
        """Calibrated probabilities."""
        return self._calibrated(self.logits(windows))

    def fit(self, windows: list[tuple[str, int, int]], labels: np.ndarray, rounds: int = ROUNDS, seed: int = 11) -> None:
        """Train on four fifths of the examples; calibrate and set the threshold on the rest."""
        order = np.random.default_rng(seed).permutation(len(windows))
        held, rest = order[:len(order) // 5], order[len(order) // 5:]
        self.train([windows[i] for i in rest], labels[rest], np.ones(len(rest)), rounds, seed)
        self.calibrate(rounded_down(self.logits([windows[i] for i in held])), labels[held], np.ones(len(held)))

    def train(self, windows: list[tuple[str, int, int]], labels: np.ndarray, shares: np.ndarray,
              rounds: int = 1, seed: int = 11) -> None:
        """Adam over all windows, each weighted by its share."""
        draw, order = np.random.default_rng(seed), np.arange(len(windows))
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(rounds):
            draw.shuffle(order)
            for start in range(0, len(order), 32):
                part = order[start:start + 32]
                step += 1
                for name, slope in self._slopes([windows[i] for i in part], labels[part], shares[part]).items():
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.999 * second[name] + 0.001 * slope ** 2
                    self.weights[name] = self.weights[name] - 0.01 * (first[name] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)

    def _slopes(self, windows: list[tuple[str, int, int]], labels: np.ndarray, shares: np.ndarray) -> dict[str, np.ndarray]:
        total = {k: np.zeros_like(v) for k, v in self.weights.items()}
        taps = self.weights["filter"].reshape(self.WIDTH, self.DIMENSIONS + 1, self.FILTERS)
        for part in self._by_length(windows):
            codes, inside = self._encode([windows[i] for i in part])
            best, pooled = self._pooled(codes, inside)
            logits = pooled @ self.weights["out"] + self.weights["shift"][0]
            error = shares[part] * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[part]) / len(labels)
            back = np.outer(error, self.weights["out"]) * (pooled > 0)  # text by filter
            places = (np.arange(len(part))[:, None, None], best[:, :, None] + np.arange(self.WIDTH))
            seen = codes[places]  # text by filter by offset
            marked = np.concatenate([self.weights["embed"][seen], inside[places][..., None]], axis=3)
            total["filter"] += np.einsum("tf,tfod->odf", back, marked).reshape(total["filter"].shape)
            to_embed = back[:, :, None, None] * taps[:, :-1].transpose(2, 0, 1)[None]
            np.add.at(total["embed"], seen, to_embed)
            total["bias"] += back.sum(axis=0)
            total["out"] += pooled.T @ error
            total["shift"] += error.sum()
        return total

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> None:
        """Fit slope and offset of held-out logits to their labels, then find the threshold."""
        scale, offset, shares = 1.0, 0.0, shares / max(shares.sum(), 1e-9)
        for _ in range(500):
            error = shares * (1 / (1 + np.exp(-np.clip(scale * logits + offset, -30, 30))) - labels)
            scale, offset = scale - 0.05 * (error * logits).sum(), offset - 0.05 * error.sum()
        self.scale, self.offset = scale, offset
        scores, found = self._calibrated(logits[labels == 1]), shares[labels == 1]
        order = np.argsort(scores)
        enough = np.cumsum(found[order]) > (1 - LEAST_RECALL) * found.sum()
        self.threshold = float(scores[order][enough.argmax()]) if len(scores) else 1.1


def rounded_down(logits: np.ndarray) -> np.ndarray:
    """Logits in steps of a hundredth, of which there are few however many examples there are."""
    return np.floor(logits * 100) / 100


def _unpacked(window: str, start: int, end: int) -> tuple[str, int, int]:
    before = min(start, CONTEXT)
    return window, before, before + end - start


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All findings of every document: ``doc_id`` and ``findings``, an array of kind, start and end.

    Positions count code points, ends are exclusive, and findings are ordered by start, then
    kind.  Kinds are those of the rules and ``model``.  A NULL or empty text has no findings.
    The network learns from all that the rules find and all strings that do not look like secrets;
    with fewer than ten different ones of either it stays silent.  Repeated rows are scanned each by itself.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py()
                findings = rule_findings(text)
                findings += other_candidates(text, findings)
                found.append([{"kind": kind, "start": start, "end": end, "likely": kind != LEARNT or looks_secret(text[start:end]),
                               "window": text[max(0, start - CONTEXT):end + CONTEXT]} for kind, start, end in findings])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _FOUND)], names=["doc_id", "found"])

    scanned = stored(rows.mapInArrow(
        scan, "doc_id long, found array<struct<kind:string,start:int,end:int,likely:boolean,window:string>>"), "secret-candidates")
    network = _trained(scanned)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).to_pylist()
            open_ = [entry for entries in found for entry in entries if entry["kind"] == LEARNT]
            if network and open_:
                scores = network.scores([_unpacked(e["window"], e["start"], e["end"]) for e in open_])
                for entry, score in zip(open_, scores, strict=True):
                    entry["secret"] = score >= network.threshold
            kept = [sorted(((e["start"], KIND_ORDER[e["kind"]], e["kind"], e["end"]) for e in entries
                            if e["kind"] != LEARNT or e.get("secret"))) for entries in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[{"kind": kind, "start": start, "end": end} for start, _, kind, end in entries]
                                            for entries in kept], _KEPT)], names=["doc_id", "findings"])

    return scanned.mapInArrow(judge, "doc_id long, findings array<struct<kind:string,start:int,end:int>>")


KIND_ORDER = {kind: i for i, kind in enumerate([*RULES, LEARNT])}
_SPAN = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_KEPT = pa.list_(pa.struct(_SPAN))
_FOUND = pa.list_(pa.struct([*_SPAN, ("likely", pa.bool_()), ("window", pa.string())]))


def _examples(table: pa.Table | pa.RecordBatch) -> tuple[list[tuple[str, int, int]], np.ndarray]:
    windows = [_unpacked(*place) for place in zip(*(table.column(c).to_pylist() for c in ("window", "start", "end")), strict=True)]
    return windows, np.array(table.column("label").to_pylist(), float)


def _trained(scanned: DataFrame) -> CharacterNetwork | None:
    """A network fitted to every different labelled candidate; secrets and other strings weigh the same in all."""
    before = F.least("e.start", F.lit(CONTEXT))
    examples = scanned.select(F.explode("found").alias("e")).where(
        (F.col("e.kind") != LEARNT) | ~F.col("e.likely")).select(
        "e.window", before.alias("start"), (before + F.col("e.end") - F.col("e.start")).alias("end"),
        (F.col("e.kind") != LEARNT).cast("int").alias("label")).distinct()
    examples = stored(examples.withColumn("mark", F.xxhash64("window", "start", "end")), "secret-examples")
    numbers = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if min(numbers.get(label, 0) for label in (0, 1)) < 10:
        return None
    total = sum(numbers.values())
    share = np.array([total / (2 * numbers[label]) for label in (0, 1)])
    held = F.pmod("mark", F.lit(5)) == 0
    tasks = math.ceil(total / EXAMPLES_PER_TASK)
    shared_out = examples.where(~held).withColumn("task", F.pmod(F.xxhash64("mark"), F.lit(tasks)))
    network = CharacterNetwork()
    for turn in range(ROUNDS):
        network.weights = _one_round(network, shared_out, share, turn)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, labels = _examples(batch)
            yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array(rounded_down(network.logits(windows)))], names=["label", "logit"])

    counted = examples.where(held).mapInArrow(measure, "label double, logit double").groupBy("label", "logit").count().orderBy(
        "label", "logit").toPandas()
    labels = counted["label"].to_numpy()
    network.calibrate(counted["logit"].to_numpy(), labels, counted["count"].to_numpy() * share[labels.astype(int)])
    return network


def _one_round(network: CharacterNetwork, examples: DataFrame, share: np.ndarray, turn: int) -> dict[str, np.ndarray]:
    """The mean of the weights that every task reaches from the network's on its own examples."""
    names = list(network.weights)

    def train(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        windows, labels = _examples(table.sort_by([("mark", "ascending"), ("label", "ascending")]))
        network.train(windows, labels, share[labels.astype(int)], seed=turn)
        return pa.table({"task": [key[0].as_py()], "n": [len(windows)],
                         "weights": [np.concatenate([network.weights[name].ravel() for name in names])]})

    trained = examples.groupBy("task").applyInArrow(train, "task long, n long, weights array<double>").orderBy("task").toPandas()
    mean = np.average(np.stack(trained["weights"]), axis=0, weights=trained["n"])
    ends = np.cumsum([network.weights[name].size for name in names])
    return {name: part.reshape(network.weights[name].shape) for name, part in zip(names, np.split(mean, ends[:-1]), strict=True)}
