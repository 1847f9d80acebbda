"""Language identification by a recurrent network over bytes.

A bidirectional gated recurrent network reads UTF-8 bytes and gives every position a
probability for each language; a document's probabilities are the means over all its
positions. The network is trained in numpy by backpropagation through time on a bounded sample and then
runs inside Spark tasks over whole texts, cut into windows that are read side by side.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import private_name, stored

WINDOW = 64  # bytes read in one run of the network
PAD = 256  # stands for positions after a text's end
UNKNOWN = "und"
# Windows read side by side; a larger number only takes more memory. Many languages take fewer windows at a time.
SIDE_BY_SIDE = 2048
SCORES_AT_ONCE = 400_000
# Texts to learn from, over all languages.
MAX_TEXTS = 300_000


def _softsign(x: np.ndarray) -> np.ndarray:
    """Runs from -1 to 1 like the hyperbolic tangent, at a quarter of its cost."""
    return x / (1 + np.abs(x))


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 * _softsign(x) + 0.5


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


@dataclass
class Direction:
    """Weights of one reading direction: a column per byte, and the recurrence; gates in the order update, reset, new.

    Windows lie along the last axis of every array, so each gate is one long run of numbers.
    """

    table: np.ndarray  # (3 * hidden, 257)
    recurrence: np.ndarray  # (3 * hidden, hidden)

    @classmethod
    def random(cls, hidden: int, rng: np.random.Generator) -> "Direction":
        table = rng.normal(0, 0.3, (3 * hidden, 257)).astype(np.float32)
        recurrence = rng.normal(0, hidden**-0.5, (3 * hidden, hidden)).astype(np.float32)
        return cls(table, recurrence).with_padding()

    def with_padding(self) -> "Direction":
        """Makes the update gate of padding keep the state as it is."""
        self.table[:, PAD] = 0
        self.table[:self.recurrence.shape[1], PAD] = 1e9
        return self

    def states(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each of ``steps``, an array (time, windows) of bytes; ``trace`` gathers what training needs."""
        hidden = self.recurrence.shape[1]
        state = np.zeros((hidden, steps.shape[1]), dtype=np.float32)
        out = np.empty((len(steps), *state.shape), dtype=np.float32)
        for t, symbols in enumerate(steps):
            given, recalled = self.table.take(symbols, axis=1), self.recurrence @ state
            gates = _gate(given[:2 * hidden] + recalled[:2 * hidden])
            update, reset = gates[:hidden], gates[hidden:]
            new = _softsign(given[2 * hidden:] + reset * recalled[2 * hidden:])
            if trace is not None:
                trace.append((state, update, reset, new, recalled[2 * hidden:]))
            state = out[t] = new + update * (state - new)
        return out

    def gradients(self, steps: np.ndarray, trace: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time of ``slopes``, the loss's gradient by each state."""
        recurrence = np.zeros_like(self.recurrence)
        inputs = np.empty((len(self.table), *steps.shape), dtype=np.float32)
        carried = np.zeros_like(slopes[0])
        for t in range(len(steps) - 1, -1, -1):
            before, update, reset, new, recalled = trace[t]
            slope = slopes[t] + carried
            at_new = slope * (1 - update) * (1 - np.abs(new)) ** 2
            at_update = slope * (before - new) * _gate_slope(update)
            at_reset = at_new * recalled * _gate_slope(reset)
            inputs[:, t] = np.concatenate([at_update, at_reset, at_new])
            through = np.concatenate([at_update, at_reset, at_new * reset])
            recurrence += through @ before.T
            carried = slope * update + self.recurrence.T @ through
        symbols = steps.ravel()
        table = np.stack([np.bincount(symbols, row.ravel(), minlength=257) for row in inputs]).astype(np.float32)
        table[:, PAD] = 0
        return table, recurrence


@dataclass
class ByteLanguageModel:
    """Both directions and the output weights; ``languages`` names the columns of the result."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # (languages, 2 * hidden + 1), the last column added to every position

    def label_positions(self, steps: np.ndarray) -> np.ndarray:
        """Language probabilities, as (time, languages, windows), of every position of ``steps`` (time, windows)."""
        return self._probabilities(self.forward.states(steps), self.backward.states(steps[::-1])[::-1])

    def _probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        hidden = ahead.shape[1]
        scores = self.output[:, :hidden] @ ahead + self.output[:, hidden:-1] @ back + self.output[:, -1:]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def document_probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities over all bytes of each text, where text i is ``data[offsets[i]:offsets[i + 1]]``."""
        lengths = np.diff(offsets)
        counts = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(lengths)), counts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, ends = offsets[:-1][owner] + number * WINDOW, offsets[1:][owner]
        totals = np.zeros((len(lengths), len(self.languages)))
        width = max(1, min(SIDE_BY_SIDE, SCORES_AT_ONCE // len(self.languages)))
        for at in range(0, len(owner), width):
            part = slice(at, at + width)
            places = starts[part] + np.arange(WINDOW)[:, None]
            held = places < ends[part]
            steps = np.where(held, data[np.minimum(places, len(data) - 1)], PAD)
            found = (self.label_positions(steps) * held[:, None]).sum(axis=0)
            np.add.at(totals, owner[part], found.T)
        return totals / np.maximum(lengths, 1)[:, None]


def train(texts: list[bytes], labels: list[str], hidden: int = 12, steps: int = 500, batch: int = 256,
          rate: float = 0.01, seed: int = 0) -> ByteLanguageModel:
    """Fits a network to windows of text with known languages, by Adam on the loss of every position."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    model = ByteLanguageModel(languages, Direction.random(hidden, rng), Direction.random(hidden, rng),
                              np.zeros((len(languages), 2 * hidden + 1), dtype=np.float32))
    if len(languages) < 2:
        return model
    symbols = np.full((len(texts), WINDOW), PAD)
    for row, text in zip(symbols, texts):
        row[:len(text[:WINDOW])] = np.frombuffer(text[:WINDOW], dtype=np.uint8)
    batch = max(1, min(batch, SCORES_AT_ONCE // len(languages)))
    targets = np.searchsorted(languages, labels)
    weights = [model.forward.table, model.forward.recurrence, model.backward.table, model.backward.recurrence, model.output]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(texts), batch)
        read, ahead_trace, back_trace = symbols[chosen].T, [], []
        ahead = model.forward.states(read, ahead_trace)
        back = model.backward.states(read[::-1], back_trace)[::-1]
        slopes = model._probabilities(ahead, back)
        slopes[:, targets[chosen], np.arange(batch)] -= 1
        slopes *= ((read != PAD) / np.float32(max(1, (read != PAD).sum())))[:, None]
        both = np.concatenate([ahead, back, np.ones_like(ahead[:, :1])], axis=1)
        output = (slopes @ both.transpose(0, 2, 1)).sum(axis=0)
        found = (*model.forward.gradients(read, ahead_trace, model.output[:, :hidden].T @ slopes),
                 *model.backward.gradients(read[::-1], back_trace, (model.output[:, hidden:-1].T @ slopes)[::-1]), output)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, gradient, m, v in zip(weights, found, first, second):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        model.forward.with_padding()
        model.backward.with_padding()
    return model


def fit_language_model(labelled: DataFrame, text: str, lang: str, row_id: str, texts_per_language: int = 1_500,
                       windows_per_text: int = 3) -> ByteLanguageModel:
    """Trains on windows of about ``texts_per_language`` texts of each language, chosen by hash of ``row_id``.

    Rows with a null or blank text or a null language teach nothing; if there are no others, the model knows no language.
    The sample is all that reaches the driver: about ``MAX_TEXTS`` texts at most, so many languages get fewer texts each.
    """
    known = labelled.where(F.col(lang).isNotNull() & (F.length(F.trim(text)) > 0))
    held = private_name("held")
    counts = stored(labelled.sparkSession, known.groupBy(lang).agg(F.count("*").alias(held)), "language_counts")
    languages = counts.count()
    if not languages:
        return train([], [])
    draw = F.pmod(F.xxhash64(row_id), F.lit(1 << 20))
    wanted = draw < F.floor((1 << 20) * F.least(F.lit(1.0), min(texts_per_language, MAX_TEXTS / languages) / F.col(held)))

    def window(number: int) -> Column:
        last = F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1
        return F.substring(F.col(text), F.pmod(F.xxhash64(F.lit(number), F.col(row_id)), last).cast("int") + 1, F.lit(WINDOW))

    sample = known.join(F.broadcast(counts), lang).where(wanted).select(lang, F.explode(F.array(*map(window, range(windows_per_text)))).alias("part"))
    rows = sorted((part.encode(), language) for language, part in sample.collect())
    return train([part for part, _ in rows], [language for _, language in rows])


def identify_languages(docs: DataFrame, text: str, model: ByteLanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, its mean probability over all bytes of the text.

    A null text or one without a letter is ``und`` with score 0, and so is every text if the model knows no language. Column ``text`` is left out; others
    stay, and input columns named like an output are replaced.
    """
    source = docs.drop("lang_pred", "score")
    kept = [c for c in source.columns if c != text]
    if not model.languages:
        return source.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    weights = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = pc.fill_null(batch.column(text), "").cast(pa.large_binary())
                texts = pa.concat_arrays([texts])
                offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2] or b"\0", dtype=np.uint8)
                found = weights.value.document_probabilities(data, offsets)
                lettered = pc.match_substring_regex(pc.fill_null(batch.column(text), ""), r"\p{L}").to_numpy(zero_copy_only=False)
                names = np.where(lettered, np.array(weights.value.languages, dtype=object)[found.argmax(axis=1)], UNKNOWN)
                scores = np.where(lettered, np.minimum(found.max(axis=1), 1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(names, pa.string()), pa.array(scores)],
                                                 names=[*kept, "lang_pred", "score"])

    schema = source.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return source.mapInArrow(identify, schema)
