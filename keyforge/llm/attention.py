"""A small causal self-attention model over subword ids, trained in numpy.

One layer: embeddings of ids and positions, one attention head that sees a
position and what stands before it, and a softmax over classes of ids.  The most
frequent ids are classes of their own; the others share classes, within which
an id has its smoothed share of the training counts.  The result is a proper
distribution over all ids at a cost that does not depend on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW = 32
# Positions of a window that are only context for the next ones, except in a text's first window.
OVERLAP = 4
DIMENSIONS = 8
CLASSES = 64
OWN_CLASSES = 32
# What may stand beside an id in a word: a frequent id, a rare one, or the word's end.
RARE, EDGE = OWN_CLASSES, OWN_CLASSES + 1
NEIGHBOURS = OWN_CLASSES + 2
# Windows worked on at a time; what is computed for them stays in the processor's cache.
BATCH = 128
# Logits are held within this distance of 0, so their exponentials need no further care.
LIMIT = np.float32(60)

_PAST = np.tri(WINDOW, dtype=np.float32)
_ONES = np.ones(max(WINDOW, CLASSES), np.float32)


@dataclass(frozen=True)
class AttentionModel:
    """Weights by name, the class of each id, and each id's log-probability within its class."""

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    within: np.ndarray


def frequent_ids(counts: np.ndarray) -> np.ndarray:
    """The own class of each frequent id, ``RARE`` for the others."""
    classes = np.full(len(counts), RARE)
    classes[np.argsort(-counts, kind="stable")[:OWN_CLASSES]] = np.arange(min(OWN_CLASSES, len(counts)))
    return classes


def neighbour_places(own: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What stands before and after each id of some words, as places in a table of ``2 * NEIGHBOURS`` columns per id.

    The words' ids stand end to end in ``ids``; ``own`` is from :func:`frequent_ids`.
    """
    kind = own[ids]
    ends = np.cumsum(lengths)
    before, after = np.concatenate([[EDGE], kind[:-1]]), np.concatenate([kind[1:], [EDGE]])
    before[ends[:-1]], after[ends - 1] = EDGE, EDGE
    return np.stack([ids * 2 * NEIGHBOURS + before, ids * 2 * NEIGHBOURS + NEIGHBOURS + after])


def id_classes(counts: np.ndarray, company: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each id, and its log-probability within the class.

    ``counts`` are the ids' counts in the training corpus.  Rare ids are grouped by
    the company they keep in its words, counted at :func:`neighbour_places`.
    """
    classes = frequent_ids(counts)
    weight = np.where(classes == RARE, company.sum(axis=1), 0)
    rare = np.flatnonzero(weight)
    weight = weight[rare].astype(float)
    parts = company[rare, :NEIGHBOURS], company[rare, NEIGHBOURS:]
    profile = np.concatenate([np.sqrt(p / np.maximum(1, p.sum(axis=1, keepdims=True))) for p in parts], axis=1)
    # Spherical k-means, started from the most frequent of them.
    groups = CLASSES - OWN_CLASSES
    centres = profile[np.argsort(-weight, kind="stable")[:groups]]
    classes[classes == RARE] = CLASSES - 1
    for _ in range(12 if len(centres) == groups else 0):
        nearest = np.argmax(profile @ centres.T, axis=1)
        sums = np.stack([np.bincount(nearest, weight * profile[:, k], minlength=groups) for k in range(profile.shape[1])], axis=1)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(1e-9, norms), centres)
        classes[rare] = OWN_CLASSES + nearest
    totals = np.bincount(classes, counts + 1.0, minlength=CLASSES)
    return classes, np.log((counts + 1.0) / totals[classes])


def text_windows(ids: np.ndarray, offsets: np.ndarray, first: int, overlap: int = OVERLAP) -> Iterator[tuple[np.ndarray, ...]]:
    """Batches of overlapping windows over texts whose ids stand end to end.

    Text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``; ``first`` is the id seen
    before its first.  Yields ``(text, inputs, targets, scored)`` per batch: each
    window's text, and for its positions the id before, the id itself and
    whether it is scored there.  Every id is scored in exactly one window.
    """
    stride = WINDOW - overlap
    lengths = np.diff(offsets)
    number = np.where(lengths > 0, 1 + np.maximum(0, lengths - WINDOW + stride - 1) // stride, 0)
    text = np.repeat(np.arange(len(lengths)), number)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * stride
    before = np.concatenate([[first], ids[:-1]])
    before[offsets[:-1][lengths > 0]] = first
    # A window may reach beyond the last text; what it finds there is blanked like the next text's ids.
    ids, before = np.concatenate([ids, np.zeros(WINDOW, ids.dtype)]), np.concatenate([before, np.zeros(WINDOW, ids.dtype)])
    place = np.arange(WINDOW)
    for at in range(0, len(text), BATCH):
        owner, begin = text[at : at + BATCH], start[at : at + BATCH]
        position = (offsets[owner] + begin)[:, None] + place
        real = place < (lengths[owner] - begin)[:, None]
        scored = real & ((begin == 0)[:, None] | (place >= overlap))
        yield owner, np.where(real, before[position], first), np.where(real, ids[position], -1), scored


def _attend(weights: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """States of a batch of windows, and what the gradients need."""
    x = weights["ids"].take(inputs, axis=0) + weights["places"]
    mixed = x.reshape(-1, DIMENSIONS) @ weights["mix"]
    query, key, value = mixed.reshape(*inputs.shape, 3, DIMENSIONS).transpose(2, 0, 1, 3)
    focus = query @ key.transpose(0, 2, 1)
    np.exp(np.clip(focus, -LIMIT, LIMIT, out=focus), out=focus)
    focus *= _PAST
    focus *= (1 / (focus @ _ONES[:WINDOW]))[..., None]
    return x + focus @ value, x, query, key, value, focus


def _logits(weights: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    logits = states @ weights["out"]
    logits += weights["bias"]
    return np.clip(logits, -LIMIT, LIMIT, out=logits)


def log_probabilities(model: AttentionModel, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """Natural log-probability of the ``targets`` at the ``scored`` positions of a batch of windows, in order."""
    at = np.flatnonzero(scored)
    ids = targets.ravel()[at]
    logits = _logits(model.weights, _attend(model.weights, inputs)[0].reshape(-1, DIMENSIONS).take(at, axis=0))
    chosen = logits[np.arange(len(ids)), model.classes[ids]]
    np.exp(logits, out=logits)
    return chosen - np.log(logits @ _ONES[:CLASSES]) + model.within[ids]


def text_scores(model: AttentionModel, ids: np.ndarray, offsets: np.ndarray, first: int) -> np.ndarray:
    """Base-10 log-probability of each text, given as in :func:`text_windows`."""
    out = np.zeros(len(offsets) - 1)
    for owner, inputs, targets, scored in text_windows(ids, offsets, first):
        found = log_probabilities(model, inputs, targets, scored)
        out += np.bincount(np.repeat(owner, scored.sum(axis=1)), found, minlength=len(out))
    return out / np.log(10)


class Trainer:
    """Gradient descent (Adam) on weights that it changes in place."""

    def __init__(self, weights: dict[str, np.ndarray], classes: np.ndarray, pace: float):
        self.weights, self.classes, self.pace, self.steps = weights, classes, pace, 0
        self.mean = {name: np.zeros_like(w) for name, w in weights.items()}
        self.square = {name: np.zeros_like(w) for name, w in weights.items()}

    def step(self, ids: np.ndarray, wanted: np.ndarray) -> None:
        """Follow the gradient of one batch of windows; ``wanted`` is -1 where a window is padded."""
        self.steps += 1
        states, x, query, key, value, focus = _attend(self.weights, ids)
        states, x_flat, wanted = states.reshape(-1, DIMENSIONS), x.reshape(-1, DIMENSIONS), wanted.ravel()
        real = wanted >= 0
        error = _logits(self.weights, states)
        np.exp(error, out=error)
        share = (real / max(1, real.sum())).astype(np.float32)
        error *= (share / (error @ _ONES[:CLASSES]))[:, None]
        error[np.arange(len(wanted)), self.classes[wanted]] -= share
        to_state = (error @ self.weights["out"].T).reshape(x.shape)
        to_score = to_state @ value.transpose(0, 2, 1)
        to_score *= focus
        to_score -= focus * (to_score @ _ONES[:WINDOW])[..., None]
        to_mixed = [to_score @ key, to_score.transpose(0, 2, 1) @ query, focus.transpose(0, 2, 1) @ to_state]
        to_mixed = np.concatenate(to_mixed, axis=-1).reshape(-1, 3 * DIMENSIONS)
        to_x = to_state.reshape(-1, DIMENSIONS) + to_mixed @ self.weights["mix"].T
        slope = {"out": states.T @ error, "bias": error.sum(axis=0), "mix": x_flat.T @ to_mixed, "places": to_x.reshape(x.shape).sum(axis=0)}
        # Sixteen bits are sorted several times faster.
        read = ids.ravel().astype(np.uint16 if len(self.classes) <= 1 << 16 else np.int64)
        order = np.argsort(read, kind="stable")
        starts = np.flatnonzero(np.diff(read[order].astype(np.int64), prepend=-1))
        used = read[order[starts]]
        slope["ids"] = np.add.reduceat(to_x[order], starts, axis=0)
        for name, change in slope.items():
            part = used if name == "ids" else slice(None)
            self.mean[name][part] = 0.9 * self.mean[name][part] + 0.1 * change
            self.square[name][part] = 0.99 * self.square[name][part] + 0.01 * change**2
            pace = self.pace * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.weights[name][part] -= pace * self.mean[name][part] / (np.sqrt(self.square[name][part]) + 1e-8)


def train(inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray, company: np.ndarray, epochs: int = 6) -> AttentionModel:
    """Fit a new model to windows of ids; ``targets`` are -1 where a window is padded.

    ``counts`` and ``company`` are those of the whole training corpus.  Without
    a window, every id has its smoothed share of ``counts``.
    """
    rng = np.random.default_rng(5)
    classes, within = id_classes(counts, company)
    d = DIMENSIONS
    shapes = {"ids": (len(counts), d), "places": (WINDOW, d), "mix": (d, 3 * d), "out": (d, CLASSES), "bias": (CLASSES,)}
    if not len(inputs):
        shares = np.log(np.maximum(1e-9, np.bincount(classes, counts + 1.0, minlength=CLASSES))).astype(np.float32)
        return AttentionModel({name: np.zeros(shape, np.float32) for name, shape in shapes.items()} | {"bias": shares}, classes, within)
    trainer = Trainer({name: rng.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}, classes, 0.01)
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(inputs)), max(1, len(inputs) // BATCH)):
            trainer.step(inputs[chosen], targets[chosen])
    return AttentionModel(trainer.weights, classes, within)


def pack_weights(weights: dict[str, np.ndarray], seen: np.ndarray, windows: int) -> np.ndarray:
    """Weights times how much they were trained, and these amounts, as one vector to be summed with others.

    ``seen`` says how often each id was read, ``windows`` how many windows there were.
    """
    shared = np.concatenate([w.ravel() for name, w in weights.items() if name != "ids"])
    return np.concatenate([(weights["ids"] * seen[:, None]).ravel(), seen, shared * float(windows), [windows]])


def averaged(model: AttentionModel, total: np.ndarray) -> AttentionModel:
    """``model`` with the mean of the weights summed in ``total``; ids that were never read keep theirs."""
    old = model.weights["ids"]
    seen = total[old.size : old.size + len(old)]
    ids = np.where(seen[:, None] > 0, total[: old.size].reshape(old.shape) / np.maximum(1, seen)[:, None], old)
    weights, at = {"ids": ids.astype(np.float32)}, old.size + len(old)
    for name, w in model.weights.items():
        if name != "ids":
            weights[name] = (total[at : at + w.size].reshape(w.shape) / total[-1]).astype(np.float32)
            at += w.size
    return AttentionModel(weights, model.classes, model.within)
