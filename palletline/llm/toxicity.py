"""Toxicity scores from a small recurrent network.

Every word enters the network as word inputs (a learned vector of the word, and
how strongly it is tied to toxic training documents) and character inputs (the
same for its beginnings and inner letter groups), so unseen forms of a toxic stem
are still recognised.  Runs of more than 32 bytes, as in scripts without spaces,
are read as overlapping pieces.  A bidirectional gated recurrent layer reads
overlapping windows of words, attention pools each window, and a document's
score comes from its strongest windows.  Vectors and network are trained together
in NumPy on a bounded sample of labelled documents; all windows of every document
are scored.

Odd rows: null and blank texts get the score of a document without evidence;
repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from palletline.llm.words import PLAIN, Words, hash_words, mix, slices

WINDOW, STRIDE, HIDDEN = 32, 16, 8
BUCKETS = 1 << 20
FOLDS = 5
CHARS = 32  # longer words are cut into overlapping pieces of this many bytes
PREFIXES, INNER = range(4, 12), 5
PRIOR = 4.0
# Text scored at once; its words' features take some fifty times as much memory.
SCORED_BYTES = 1 << 20
# Word forms whose inputs are worked out at once.
FORMS = 1 << 14
EVIDENCE = 5
VECTOR, VECTORS = 8, 1 << 14  # size and number of learned word and letter vectors
INPUTS = EVIDENCE + 2 * VECTOR
FORM_FEATURES = 1 + len(PREFIXES) + CHARS - INNER - 1
TABLES = ("word", "letters")
KEPT = 0.5  # share of words that keep their vectors in a training step
PASSES = 2  # over the sample at full pace; more of them and vectors learn it by heart


def _pieces(words: Words) -> Words:
    """The words, those longer than ``CHARS`` bytes as overlapping pieces."""
    step = CHARS // 2
    counts = np.maximum(0, -(-(words.sizes - CHARS) // step)) + 1
    if not len(counts) or counts.max() == 1:
        return words
    ends = np.concatenate(([0], np.cumsum(counts)))
    owner = np.repeat(np.arange(len(counts)), counts)
    skipped = (np.arange(len(owner)) - ends[owner]) * step
    starts, sizes = words.starts[owner] + skipped, np.minimum(words.sizes[owner] - skipped, CHARS)
    hashes = words.hashes[owner]
    cut = np.flatnonzero(counts[owner] > 1)
    place = np.arange(CHARS)
    letters = words.data[np.minimum(starts[cut][:, None] + place, len(words.data) - 1)]
    letters = np.where(place < sizes[cut][:, None], letters, 0).astype(np.uint8)
    value = sizes[cut].astype(np.uint64)
    for eight in letters.view("<u8").T:
        value = mix(value ^ eight)
    hashes[cut] = value
    return Words(hashes, ends[words.bounds], words.data, starts, sizes)


def _form_features(words: Words, first: np.ndarray) -> np.ndarray:
    """Hashed features of the words at ``first``, a row each: the word, its
    beginnings, its inner letter groups; ``BUCKETS`` where absent."""
    sizes, starts = words.sizes[first], words.starts[first]
    at = np.minimum(starts[:, None] + np.arange(CHARS), len(words.data) - 1)
    letters = words.data[at].astype(np.uint64)
    absent = np.uint64(BUCKETS)
    features = np.full((len(first), FORM_FEATURES), BUCKETS, np.int32)
    features[:, 0] = words.hashes[first] % absent
    begun = np.full(len(first), 17, dtype=np.uint64)
    for k in range(max(PREFIXES)):
        begun = mix(begun * np.uint64(31) + letters[:, k])
        if k + 1 in PREFIXES:
            features[:, 2 + k - PREFIXES[0]] = np.where(sizes > k, begun % absent, absent)
    for k in range(1, CHARS - INNER):
        if not (sizes >= k + INNER).any():
            break
        group = np.full(len(first), 71, dtype=np.uint64)
        for j in range(INNER):
            group = group * np.uint64(257) + letters[:, k + j]
        features[:, len(PREFIXES) + k] = np.where(sizes >= k + INNER, mix(group) % absent, absent)
    return features


def _inputs(features: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Inputs of each word form from its features' evidence."""
    known = evidence[features]
    starts = known[:, 1:1 + len(PREFIXES)]
    inner = known[:, 1 + len(PREFIXES):]
    return np.stack([known[:, 0], starts.max(axis=1), starts.mean(axis=1), inner.max(axis=1),
                     np.minimum(known[:, 0], starts.max(axis=1))], axis=1).astype(np.float32)


def _evidence(toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of each feature's toxic share to the average share;
    0 for unseen and absent features."""
    base = max(toxic[-1], 1e-3) / max(total[-1], 1)
    ratio = (toxic + PRIOR * base) / ((total + PRIOR) * base)
    ratio[-1] = 1
    return np.log(ratio).astype(np.float32)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of each document: first word, length, document."""
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, np.maximum(0, -(-(lengths - WINDOW) // STRIDE)) + 1, 0)
    owner = np.repeat(np.arange(len(lengths)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = bounds[owner] + within * STRIDE
    return start, np.minimum(WINDOW, bounds[owner + 1] - start), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _vector_rows(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the vector tables for each form's features (the last row stands for
    absent ones), and one over its number of letter groups."""
    rows = np.where(features < BUCKETS, features % VECTORS, VECTORS)
    return rows, 1 / np.maximum(1, (rows[:, 1:] < VECTORS).sum(axis=1, keepdims=True)).astype(np.float32)


class Network:
    """Learned word and letter vectors, a bidirectional GRU over them and the
    evidence, attention pooling and a logistic output."""

    def __init__(self, seed: int = 5):
        rng, h = np.random.default_rng(seed), HIDDEN
        new = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"att": new(2 * h, h), "att_v": new(h), "out": new(2 * h), "out_b": np.zeros(1, np.float32)}
        # Vectors start at zero, and so those of words never seen stay there.
        self.weights |= {name: np.zeros((VECTORS + 1, VECTOR), np.float32) for name in TABLES}
        for side in "fb":
            self.weights |= {f"x{side}": new(INPUTS, 3 * h), f"h{side}": new(h, 3 * h),
                             f"b{side}": np.zeros(3 * h, np.float32)}

    def vectors(self, features: np.ndarray) -> np.ndarray:
        """The vector of each word form, and the mean vector of its letter groups."""
        rows, shares = _vector_rows(features)
        letters = np.zeros((len(rows), VECTOR), np.float32)
        for column in rows[:, 1:].T:
            letters += self.weights["letters"][column]
        return np.concatenate([self.weights["word"][rows[:, 0]], letters * shares], axis=1)

    def vector_gradients(self, features: np.ndarray, slopes: np.ndarray) -> dict:
        """What the vectors of each form add to the loss, carried to the tables."""
        rows, shares = _vector_rows(features)
        parts = {"word": (rows[:, 0], slopes[:, :VECTOR]),
                 "letters": (rows[:, 1:].ravel(), np.repeat(slopes[:, VECTOR:] * shares, rows.shape[1] - 1, axis=0))}
        grads = {name: np.stack([np.bincount(at, value, VECTORS + 1) for value in values.T], axis=1)
                 for name, (at, values) in parts.items()}
        for grad in grads.values():
            grad[VECTORS] = 0
        return grads

    def _run(self, x: np.ndarray, mask: np.ndarray, side: str, tape: list | None) -> np.ndarray:
        """States (time, window, hidden) of one direction; masked steps keep the state."""
        w, h = self.weights, HIDDEN
        state = np.zeros((x.shape[1], h), np.float32)
        states = np.empty((*x.shape[:2], h), np.float32)
        projected = x @ w[f"x{side}"] + w[f"b{side}"]
        for t in (range(len(x)) if side == "f" else reversed(range(len(x)))):
            inner = state @ w[f"h{side}"]
            gates = _sigmoid(projected[t][:, :2 * h] + inner[:, :2 * h])
            reset, keep = gates[:, :h], gates[:, h:]
            fresh = np.tanh(projected[t][:, 2 * h:] + reset * inner[:, 2 * h:])
            live = mask[t][:, None]
            if tape is not None:
                tape.append((t, state, reset, keep, fresh, inner[:, 2 * h:], live))
            state = np.where(live, (1 - keep) * fresh + keep * state, state)
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray):
        w = self.weights
        hidden = np.tanh(states @ w["att"])
        energy = np.where(mask, hidden @ w["att_v"], -1e9)
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=0)
        return hidden, share, pooled

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(x, mask, "f", None), self._run(x, mask, "b", None)], axis=2)
        return self._pool(states, mask)[2] @ self.weights["out"] + self.weights["out_b"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, target: np.ndarray, weight: np.ndarray
                  ) -> tuple[dict, np.ndarray]:
        """Gradients of the weights and of the inputs."""
        w, h = self.weights, HIDDEN
        tapes: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._run(x, mask, s, tapes[s]) for s in "fb"], axis=2)
        hidden, share, pooled = self._pool(states, mask)
        slope = (_sigmoid(pooled @ w["out"] + w["out_b"]) - target) * weight / weight.sum()
        grads = {"out": pooled.T @ slope, "out_b": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * w["out"]
        along = (states * to_pooled).sum(axis=2)
        energy = share * (along - (share * along).sum(axis=0))
        to_hidden = energy[:, :, None] * w["att_v"] * (1 - hidden ** 2)
        grads["att_v"] = np.einsum("tn,tnh->h", energy, hidden)
        grads["att"] = np.einsum("tni,tnj->ij", states, to_hidden)
        to_states = share[:, :, None] * to_pooled + to_hidden @ w["att"].T
        to_x = np.zeros_like(x)
        for k, side in enumerate("fb"):
            back = np.zeros((x.shape[1], h), np.float32)
            for name in ("x", "h", "b"):
                grads[name + side] = np.zeros_like(w[name + side])
            for t, before, reset, keep, fresh, inner, live in reversed(tapes[side]):
                back = back + to_states[t][:, k * h:(k + 1) * h]
                active = np.where(live, back, 0)
                to_fresh = active * (1 - keep) * (1 - fresh ** 2)
                to_keep = active * (before - fresh) * keep * (1 - keep)
                to_reset = to_fresh * inner * reset * (1 - reset)
                outer = np.concatenate([to_reset, to_keep, to_fresh], axis=1)
                recurrent = np.concatenate([to_reset, to_keep, to_fresh * reset], axis=1)
                grads["x" + side] += x[t].T @ outer
                to_x[t] += outer @ w["x" + side].T
                grads["b" + side] += outer.sum(axis=0)
                grads["h" + side] += before.T @ recurrent
                back = np.where(live, active * keep + recurrent @ w["h" + side].T, back)
        return grads, to_x

    def fit(self, known: np.ndarray, form: np.ndarray, features: np.ndarray, mask: np.ndarray, target: np.ndarray, weight: np.ndarray,
            steps: int = 500, batch: int = 256, rate: float = 0.01, seed: int = 11) -> None:
        """Adam on random batches.  ``known`` is the evidence of each window's words,
        ``form`` their rows in ``features``.  Words lose their vectors at random, so
        that the network doesn't lean on single words of the sample."""
        rng = np.random.default_rng(seed)
        slower = min(1.0, PASSES * known.shape[1] / (steps * batch))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, known.shape[1], batch)
            forms, place = np.unique(form[:, pick], return_inverse=True)
            place = place.reshape(form.shape[0], batch)
            kept = (rng.random(place.shape) < KEPT)[:, :, None]
            x = np.concatenate([known[:, pick], self.vectors(features[forms])[place] * kept], axis=2)
            grads, to_x = self.gradients(x, mask[:, pick], target[pick], weight[pick])
            slopes = (to_x[:, :, EVIDENCE:] * kept).reshape(-1, 2 * VECTOR)
            slopes = np.stack([np.bincount(place.ravel(), value, len(forms)) for value in slopes.T], axis=1)
            grads |= self.vector_gradients(features[forms], slopes)
            for k, g in grads.items():
                # Vectors share one pace, so that rare words move little.
                size = np.square(g).max() if k in TABLES else g * g
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * size
                pace = rate * min(1.0, 2 * (1 - step / (steps + 1))) * (slower if k in TABLES else 1)
                self.weights[k] = (self.weights[k] - pace * (mean[k] / (1 - 0.9 ** step))
                                   / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)


def _strongest(values: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
    """A document's three largest window values, missing ones as the smallest."""
    order = np.lexsort((-values, owner))
    place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    top = np.full((documents, 3), -6.0)
    top[owner[order][place < 3], place[place < 3]] = np.clip(values[order][place < 3], -6, 12)
    return top


class Model:
    """Evidence table, network and the weights that turn windows into a score."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, toxic_share: float):
        """``toxic_share``: share of toxic rows among all labelled ones; the
        sample may hold more of them."""
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        fold = np.arange(len(texts)) % FOLDS
        seen = np.zeros((FOLDS, 2, BUCKETS + 1), dtype=np.float32)
        for row in range(len(texts)):
            words = _pieces(hash_words(texts.slice(row, 1), PLAIN))
            features = np.unique(_form_features(words, np.unique(words.hashes, return_index=True)[1])) \
                if len(words.hashes) else np.empty(0, np.int32)
            features = np.append(features[features < BUCKETS], BUCKETS)
            seen[fold[row], int(toxic[row]), features] += 1
        total = seen.sum(axis=1)
        # Each fold's documents see evidence from the other folds only, as
        # new documents will.
        tables = [_evidence(seen[:, 1].sum(0) - seen[k, 1], total.sum(0) - total[k]) for k in range(FOLDS)]
        self.evidence = _evidence(seen[:, 1].sum(0), total.sum(0))
        del seen, total

        rng = np.random.default_rng(3)
        self.network = Network()
        xs, masks, rows, forms, features = [], [], [], [], []
        for k in range(FOLDS):
            members = np.flatnonzero(fold == k)
            for begin in range(0, len(members), 200):
                part = members[begin:begin + 200]
                words = _pieces(hash_words(texts.take(pa.array(part)), PLAIN))
                start, length, owner = _windows(words.bounds)
                if not len(start):
                    continue
                _, first, form = np.unique(words.hashes, return_index=True, return_inverse=True)
                known = _form_features(words, first)
                x = _inputs(known, tables[k])
                strong = np.add.reduceat(np.append(np.maximum(x, 0).sum(axis=1)[form], 0), start)
                strong += rng.random(len(strong)) * 1e-3
                rank = np.lexsort((-strong, owner))
                place = np.empty(len(rank), np.int64)
                place[rank] = np.arange(len(rank)) - np.searchsorted(owner[rank], owner[rank])
                # A toxic document is taught by its strongest windows alone.
                use = (place < 2) | (~toxic[part][owner] & (rng.random(len(owner)) < 0.1))
                at, mask = self._gather(form, start[use], length[use])
                used, place = np.unique(at, return_inverse=True)
                xs.append(x[at]), masks.append(mask), rows.append(part[owner[use]])
                forms.append(place.reshape(at.shape) + sum(map(len, features)))
                features.append(known[used])
        x, mask, form = (np.concatenate(parts, axis=1) for parts in (xs, masks, forms))
        rows, features = np.concatenate(rows), np.concatenate(features)
        target = toxic[rows].astype(np.float32)
        weight = np.where(target > 0, (target == 0).sum() / max(1, target.sum()) / 3, 1.0).astype(np.float32)
        self.network.fit(x, form, features, mask, target, np.maximum(weight, 1))
        del x, mask, form, features, xs, masks, forms

        tops = np.empty((len(texts), 3))
        for k in range(FOLDS):
            members = np.flatnonzero(fold == k)
            for begin in range(0, len(members), 200):
                part = members[begin:begin + 200]
                tops[part] = self._tops(texts.take(pa.array(part)), tables[k])
        self.scale = np.zeros(4)
        design = np.column_stack([tops, np.ones(len(tops))])
        ridge = np.diag([0.05, 0.05, 0.05, 1e-3])
        for _ in range(30):  # Newton steps of a logistic fit
            p = _sigmoid(design @ self.scale)
            slope = design.T @ (toxic - p) - ridge @ self.scale
            self.scale += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, slope)
        odds = toxic.mean() / max(1e-9, 1 - toxic.mean())
        self.scale[3] += np.log(toxic_share / max(1e-9, 1 - toxic_share) / odds)

    @staticmethod
    def _gather(form: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forms of the words in each window, and which places are filled."""
        step = np.arange(WINDOW)[:, None]
        return form[np.minimum(start + step, len(form) - 1)], step < length

    def _tops(self, texts: pa.Array, evidence: np.ndarray) -> np.ndarray:
        words = _pieces(hash_words(texts, PLAIN))
        start, length, owner = _windows(words.bounds)
        _, first, form = np.unique(words.hashes, return_index=True, return_inverse=True)
        x = np.empty((len(first), INPUTS), np.float32)
        for begin in range(0, len(first), FORMS):
            features = _form_features(words, first[begin:begin + FORMS])
            x[begin:begin + FORMS, :EVIDENCE] = _inputs(features, evidence)
            x[begin:begin + FORMS, EVIDENCE:] = self.network.vectors(features)
        values = np.empty(len(start), np.float32)
        for begin in range(0, len(start), 4096):
            cut = slice(begin, begin + 4096)
            at, mask = self._gather(form, start[cut], length[cut])
            values[cut] = self.network.logits(x[at], mask)
        return _strongest(values, owner, len(texts))

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self._tops(texts, self.evidence) @ self.scale[:3] + self.scale[3])


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's labels are kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          toxic_rows: int = 2000, clean_rows: int = 5000, sample_chars: int = 30_000) -> Model | None:
    """Fit a model on a bounded sample of the labelled documents that are not
    held out; None if they are not of both kinds.

    The sample holds at most ``toxic_rows`` and ``clean_rows`` documents, and of
    each a stretch of at most ``sample_chars`` characters, anywhere in the text.
    """
    marks = (labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
             .groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").alias("toxic")))
    counts = dict(marks.groupBy("toxic").count().collect())
    if not counts.get(0) or not counts.get(1):
        return None
    chosen = None
    for kind, bound in ((1, toxic_rows), (0, clean_rows)):
        some = marks.where(F.col("toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(bound)
        chosen = some if chosen is None else chosen.unionByName(some)
    begin = F.pmod(F.xxhash64(id_col), F.greatest(F.length(text_col) - sample_chars + 1, F.lit(1))).cast("int")
    texts = docs.select(F.col(id_col).alias("_id"),
                        F.col(text_col).substr(begin + 1, F.lit(sample_chars)).alias("text"))
    sample = texts.join(chosen, "_id").select("_id", "text", "toxic").toArrow().sort_by("_id")
    toxic = np.asarray(sample.column("toxic")).astype(bool)
    if not toxic.any() or toxic.all():
        return None
    return Model(sample.column("text"), toxic, counts[1] / (counts[0] + counts[1]))


def with_scores(docs: DataFrame, model: Model | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each text, 0 to 1, as ``score_col``; a column
    that has this name already is replaced.  Without a model every score is 0."""
    docs = docs.drop(score_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, SCORED_BYTES):
                score = model.score(part.column(text_col)) if model else np.zeros(part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score, pa.float64())],
                                                 names=[*part.schema.names, score_col])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))


def without_toxic(docs: DataFrame, model: Model | None, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, unchanged."""
    free = "_toxicity" + "_" * max(map(len, docs.columns))
    return with_scores(docs, model, text_col, free).where(F.col(free) < limit).drop(free)
