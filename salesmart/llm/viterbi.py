"""Batched Viterbi decoding with a constant penalty for every label change."""

import numpy as np

_BLOCK_SIZE = 128


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and the labels of the spans that maximise total score minus `penalty` per label change.

    `scores` is an integer array of shape (items, labels), and `offsets` splits the items into sequences. `penalty`
    must be positive. Ties resolve to the lower label.
    """
    if not len(scores):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    non_empty = np.diff(offsets) > 0
    sequence_starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    # A zero penalty at the start of each sequence makes it independent of the previous one.
    switch_scores = np.full(len(scores), -penalty, np.int32)
    switch_scores[sequence_starts] = 0
    states = _run_forward_pass(scores, switch_scores)

    is_switch = np.ones(states.shape, bool)
    np.less_equal(states[:, :-1], switch_scores[1:], out=is_switch[:, 1:])
    switch_indices = np.flatnonzero(is_switch)
    starts, labels = [], []
    while len(ends):
        labels.append(states[:, ends - 1].argmax(axis=0))
        row_offsets = labels[-1] * len(scores)
        starts.append(
            switch_indices[np.searchsorted(switch_indices, row_offsets + ends) - 1]
            - row_offsets
        )
        unfinished = starts[-1] > sequence_starts
        sequence_starts = sequence_starts[unfinished]
        ends = starts[-1][unfinished]
    order = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[order], np.concatenate(labels)[order]


def _run_forward_pass(scores: np.ndarray, switch_scores: np.ndarray) -> np.ndarray:
    """Return the score of the best path ending at each (label, item), relative to the best score at that item.

    All blocks of items are processed in lockstep from speculative initial states. A block is recomputed if its initial
    state differs from the previous block's final state. States converge quickly regardless of initialization (Maleki,
    Musuvathi and Mytkowicz, 2014), so a few passes give the exact result for any sequence length.
    """
    n_items, n_labels = scores.shape
    padding = -n_items % _BLOCK_SIZE
    scores = (
        np.pad(scores, [(0, padding), (0, 0)])
        .reshape(-1, _BLOCK_SIZE, n_labels)
        .transpose(1, 2, 0)
        .copy()
    )
    switch_scores = (
        np.pad(switch_scores, (0, padding)).reshape(-1, _BLOCK_SIZE).T.copy()
    )
    states = np.ones(scores.shape, np.int32)
    initial_states = np.zeros(scores.shape[1:], np.int32)
    blocks = np.arange(scores.shape[2])
    while len(blocks):
        state = initial_states[:, blocks]
        for step in range(_BLOCK_SIZE):
            state = np.maximum(state, switch_scores[step].take(blocks)) + scores[
                step
            ].take(blocks, axis=1)
            state -= state.max(axis=0)
            changed = (state != states[step].take(blocks, axis=1)).any(axis=0)
            blocks = blocks[changed]
            state = state.compress(changed, axis=1)
            states[step][:, blocks] = state
            if not len(blocks):
                break
        blocks = 1 + np.flatnonzero(
            (initial_states[:, 1:] != states[-1][:, :-1]).any(axis=0)
        )
        initial_states[:, 1:] = states[-1][:, :-1]
    return states.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_items]
