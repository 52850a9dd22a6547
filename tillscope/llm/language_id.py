"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained in numpy, by backpropagation through time, on a bounded
sample of labelled documents. It labels every byte of a text with probabilities
of the languages; their mean is the document's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that the network reads in a row; texts are cut into such stretches and read whole.
STEPS = 64
HIDDEN = 8
#: Stretches that are read side by side, which bounds memory for very long texts.
SIDE_BY_SIDE = 8192
UNKNOWN = "und"


def _run(table: np.ndarray, recurrent: np.ndarray, steps: np.ndarray, trace: bool = False) -> list[tuple]:
    """States after each step. A gate decides how much of a state is replaced, and what of it is read."""
    state, states = np.zeros((steps.shape[1], HIDDEN), np.float32), []
    for row in steps:
        read, seen = state @ recurrent, table[row]
        gate = np.tanh(0.5 * (seen[:, :HIDDEN] + read[:, :HIDDEN])) * 0.5 + 0.5
        new = np.tanh(seen[:, HIDDEN:] + gate * read[:, HIDDEN:])
        after = state + gate * (new - state)
        states.append((after, state, gate, new, read[:, HIDDEN:]) if trace else (after,))
        state = after
    return states


def _back(recurrent: np.ndarray, steps: np.ndarray, trace: list[tuple], errors: list[np.ndarray]) -> list[np.ndarray]:
    """Gradients of the table and the recurrent weights, given those of the states."""
    d_table, d_recurrent = np.zeros((256, 2 * HIDDEN), np.float32), np.zeros_like(recurrent)
    later = np.zeros_like(errors[0])
    for row, (_, state, gate, new, read), error in zip(steps[::-1], trace[::-1], errors[::-1], strict=True):
        error = error + later
        d_new = error * gate * (1 - new * new)
        d_gate = (error * (new - state) + d_new * read) * gate * (1 - gate)
        np.add.at(d_table, row, np.hstack([d_gate, d_new]))
        d_read = np.hstack([d_gate, d_new * gate])
        d_recurrent += state.T @ d_read
        later = error * (1 - gate) + d_read @ recurrent.T
    return [d_table, d_recurrent]


@dataclass
class ByteTagger:
    """The trained network: input tables and recurrent weights of both directions, output weights and bias."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def train(cls, texts: dict[str, list[str]], rounds: int = 200, batch: int = 256, seed: int = 1) -> ByteTagger:
        """Learn from texts by language; every language has the same share in each round."""
        rng, languages = np.random.default_rng(seed), sorted(texts)
        stretches = [_stretches(texts[name])[0] for name in languages]
        shapes = [(256, 2 * HIDDEN), (HIDDEN, 2 * HIDDEN)] * 2 + [(2 * HIDDEN, len(languages)), (len(languages),)]
        weights = [(rng.standard_normal(s) * 0.3).astype(np.float32) for s in shapes]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for k in range(1, rounds + 1):
            answers = rng.integers(len(languages), size=batch)
            steps = np.stack([stretches[a][rng.integers(len(stretches[a]))] for a in answers]).T
            forth, back = (_run(*weights[i : i + 2], s, trace=True) for i, s in ((0, steps), (2, steps[::-1])))
            states = np.stack([np.hstack([f[0], b[0]]) for f, b in zip(forth, back[::-1], strict=True)])
            wrong = _shares(states @ weights[4] + weights[5])
            wrong[:, np.arange(batch), answers] -= 1
            wrong /= batch * STEPS
            errors = wrong @ weights[4].T
            slopes = [
                *_back(weights[1], steps, forth, list(errors[:, :, :HIDDEN])),
                *_back(weights[3], steps[::-1], back, list(errors[::-1, :, HIDDEN:])),
                np.tensordot(states, wrong, ((0, 1), (0, 1))),
                wrong.sum((0, 1)),
            ]
            rate = 0.02 * min(1, 2 * (1 - k / (rounds + 1)))
            for w, m, v, g in zip(weights, mean, square, slopes, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
        return cls(languages, weights)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and mean probability of each text; ``und`` and 0 for those without a letter."""
        worded = [k for k, text in enumerate(texts) if any(map(str.isalpha, text or ""))]
        answers = [(UNKNOWN, 0.0)] * len(texts)
        if not worded or not self.languages:
            return answers
        steps, lengths, owners = _stretches([texts[k] for k in worded])
        totals = np.zeros((len(worded), len(self.languages)))
        for k in range(0, len(steps), SIDE_BY_SIDE):
            part, length = np.ascontiguousarray(steps[k : k + SIDE_BY_SIDE].T), lengths[k : k + SIDE_BY_SIDE]
            forth, back = _run(*self.weights[:2], part), _run(*self.weights[2:4], part[::-1])
            shares = np.zeros((len(length), len(self.languages)), np.float32)
            for step, (f, b) in enumerate(zip(forth, back[::-1], strict=True)):
                own = f[0] @ self.weights[4][:HIDDEN] + b[0] @ self.weights[4][HIDDEN:] + self.weights[5]
                shares += _shares(own) * (step < length)[:, None]
            np.add.at(totals, owners[k : k + SIDE_BY_SIDE], shares)
        totals /= totals.sum(1, keepdims=True)
        for k, own in zip(worded, totals, strict=True):
            answers[k] = self.languages[int(own.argmax())], float(own.max())
        return answers


def _shares(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(np.minimum(scores, 60))
    return grown / grown.sum(-1, keepdims=True)


def _stretches(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``STEPS``, the bytes in each row, and the text that it belongs to."""
    coded = [text.encode("utf-8", "surrogatepass") for text in texts]
    sizes = np.array([len(c) for c in coded])
    rows = -(-sizes // STEPS)
    joined = b"".join(c.ljust(STEPS * int(r), b" ") for c, r in zip(coded, rows, strict=True))
    lengths = np.full(rows.sum(), STEPS)
    lengths[rows.cumsum()[rows > 0] - 1] = (sizes - STEPS * (rows - 1))[rows > 0]
    return np.frombuffer(joined, np.uint8).reshape(-1, STEPS), lengths, np.repeat(np.arange(len(texts)), rows)


def learn_languages(labelled: DataFrame, sample: int = 600, snippet: int = 512) -> ByteTagger:
    """Train on about ``sample`` rows for each language of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Of each sampled text, ``snippet`` characters from a place that depends on
    the doc_id are read. Rows without text or language are left out.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return ByteTagger([], [])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample / n)])
    first = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.char_length("text") - snippet, F.lit(1))) + 1
    rows = (
        labelled.where(drawn < share[F.col("lang")])
        .select("lang", F.substring("text", first.cast("int"), F.lit(snippet)).alias("text"))
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    return ByteTagger.train(texts)


def identify_languages(docs: DataFrame, tagger: ByteTagger, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced.

    Whole texts are read. A text that is null or has no letter is ``und``, with
    score 0, as is every text if no language was learned.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for k in range(0, len(texts), 512):
            found += tagger.predict(texts.iloc[k : k + 512].tolist())
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found: Column = predict(F.col(text))
    return docs.select(*[docs[f"`{c}`"] for c in kept], found.alias("_found")).select(
        *[F.col(f"`{c}`") for c in kept], "_found.lang_pred", "_found.score"
    )
