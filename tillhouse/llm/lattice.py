"""Segmentation lattices for a batch of texts, and path sampling without replacement.

A path's probability is proportional to the product of its pieces' weights. Texts are split into segments at boundaries
no piece can span, so a text's lattice is the concatenation of its segment lattices and each distinct one is built once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count, pairwise
from math import exp, expm1, inf, log, log1p
from random import Random

import numpy as np

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    KeyIndex,
    eight_byte_windows,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    argsort_uint64,
)

# UTF-8 character length by leading byte. Continuation bytes map to 1.
_CHARACTER_BYTES = np.repeat(np.array([1, 2, 3, 4], np.uint8), [0xC0, 0x20, 0x10, 0x10])

# Terminal node shared by all segments.
_END = 0


class PieceTrie:
    """A byte trie of matchable pieces. ``fallbacks`` holds either one piece per byte or a single unknown piece."""

    def __init__(
        self,
        pieces: dict[bytes, int],
        log_weights: np.ndarray,
        fallbacks: Sequence[int],
    ):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)} | {b""}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.moves = KeyIndex(
            np.array(
                [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]],
                np.int64,
            )
        )
        self.pieces = np.array(
            [pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.log_weights = log_weights
        self.fallbacks = np.array(fallbacks, np.int32)

        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for prefix in prefixes:
            if len(prefix) > 1:
                self._separable[prefix[-2], prefix[-1]] = False

    def separable(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that are split in every segmentation."""
        return self._separable.take(content[:-1].astype(np.uint16) << 8 | content[1:])


class Lattice:
    """Lattices for a batch of segments. A node is a segment suffix, and its edges are the pieces matching its start.

    Segments with a common suffix share its nodes, and ``roots`` holds the start node of each segment. ``log_probs``
    holds each edge's transition log probability, marginalized over all continuations. The total mass of the paths
    with a given prefix is therefore known exactly, which makes it a perfect heuristic for A*.
    """

    def __init__(
        self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray, trie: PieceTrie
    ):
        self.roots, suffix_lengths, first_bytes, next_nodes = _build_suffix_nodes(
            content, starts, ends
        )
        layers = _find_edges(first_bytes, next_nodes, trie)
        degrees = np.bincount(
            np.concatenate([nodes for nodes, _, _ in layers]),
            minlength=len(suffix_lengths),
        )
        self.first_edges = counts_to_offsets(degrees)
        self.pieces, self.targets = np.empty((2, self.first_edges[-1]), np.int32)
        write_offsets = self.first_edges.copy()
        for nodes, pieces, targets in reversed(layers):
            edges = write_offsets.take(nodes)
            write_offsets[nodes] = edges + 1
            self.pieces[edges], self.targets[edges] = pieces, targets

        self.log_probs = trie.log_weights.take(self.pieces)
        backward_scores = np.zeros(len(suffix_lengths))
        for low, high in pairwise(np.bincount(suffix_lengths).cumsum().tolist()):
            edges = slice(self.first_edges[low], self.first_edges[high])
            sources = counts_to_group_ids(degrees[low:high])
            scores = self.log_probs[edges] + backward_scores.take(self.targets[edges])
            max_scores = np.full(high - low, -np.inf)
            np.maximum.at(max_scores, sources, scores)
            backward_scores[low:high] = max_scores + np.log(
                np.bincount(sources, np.exp(scores - max_scores.take(sources)))
            )
            self.log_probs[edges] = scores - backward_scores[low:high].take(sources)
        self._shares = np.exp(self.log_probs)
        self._shares[self.first_edges[2:] - 1] = np.inf

    def walk(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its segment. Return the flattened edges and per-path offsets."""
        walk_ids = np.arange(len(nodes))
        steps = []
        lengths = np.zeros(len(nodes), np.int64)
        while len(walk_ids):
            seeds = mix64(seeds + GOLDEN_RATIO_64)
            edges = self._choose(nodes, seeds * 2.0**-64)
            steps.append((walk_ids, edges))
            lengths[walk_ids] = len(steps)
            nodes = self.targets.take(edges)
            (active,) = (nodes != _END).nonzero()
            walk_ids = walk_ids.take(active)
            nodes = nodes.take(active)
            seeds = seeds.take(active)
        offsets = counts_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int64)
        for step, (walk_ids, edges) in enumerate(steps):
            path[step:][offsets.take(walk_ids)] = edges
        return path, offsets

    def _choose(self, nodes: np.ndarray, uniform_samples: np.ndarray) -> np.ndarray:
        """Select an outgoing edge for each node by inverse transform sampling."""
        edges = self.first_edges.take(nodes)
        residuals = uniform_samples - self._shares.take(edges)
        (active,) = (residuals >= 0).nonzero()
        pending, candidates = active, edges
        while len(active):
            edges[pending] = candidates = candidates.take(active) + 1
            residuals = residuals.take(active) - self._shares.take(candidates)
            (active,) = (residuals >= 0).nonzero()
            pending = pending.take(active)
        return edges


def _build_suffix_nodes(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each segment's root, and each node's suffix length, first byte and next node.

    Nodes are numbered by suffix length, so every edge points to a lower-numbered node. Segments are sorted by their
    last eight bytes in reverse, and each adds only the nodes it does not share with the previous segment.
    """
    lengths = ends - starts
    tails = eight_byte_windows(np.pad(content, (8, 0)))[ends] & ~LOW_BYTE_MASKS.take(
        8 - lengths, mode="clip"
    )
    order = argsort_uint64(tails)
    tails, lengths, shared = (
        tails.take(order),
        lengths.take(order),
        np.zeros_like(lengths),
    )
    matching_bytes = 8 - np.searchsorted(LOW_BYTE_MASKS, tails[1:] ^ tails[:-1])
    shared[1:] = np.minimum(matching_bytes, np.minimum(lengths[1:], lengths[:-1]))

    # A key packs the suffix length and the segment's sort position. Shared nodes resolve to the nearest preceding key.
    keys = np.sort(
        np.append(
            0,
            concat_ranges(shared + 1, lengths - shared) << 32
            | counts_to_group_ids(lengths - shared),
        )
    )
    suffix_lengths = keys >> 32
    roots = np.empty_like(starts)
    roots[order] = np.searchsorted(
        keys[1:], lengths << 32 | np.arange(len(order)), side="right"
    )
    first_bytes = np.append(
        np.uint8(0),
        content.take(ends.take(order).take(keys[1:] & 0xFFFFFFFF) - suffix_lengths[1:]),
    )
    return (
        roots,
        suffix_lengths,
        first_bytes,
        np.searchsorted(keys[1:], keys - (1 << 32), side="right"),
    )


def _find_edges(
    first_bytes: np.ndarray, next_nodes: np.ndarray, trie: PieceTrie
) -> list[tuple]:
    """Return all edges as (nodes, pieces, targets) layers, shortest pieces first. Nodes are unique within a layer."""
    char_widths = _CHARACTER_BYTES.take(first_bytes)
    has_char_edge = np.arange(len(first_bytes)) == _END
    nodes = cursors = np.flatnonzero(~has_char_edge)
    states = np.zeros(len(nodes), np.int64)
    layers = []
    for length in count(1):
        states = trie.moves.find(states << 8 | first_bytes.take(cursors)) + 1
        pieces = trie.pieces.take(states)
        cursors = next_nodes.take(cursors)
        matched = np.flatnonzero(pieces >= 0)
        matched_nodes = nodes.take(matched)
        layers.append((matched_nodes, pieces.take(matched), cursors.take(matched)))
        has_char_edge[matched_nodes[char_widths.take(matched_nodes) == length]] = True
        active = np.flatnonzero((states > 0) & (cursors != _END))
        nodes = nodes.take(active)
        states = states.take(active)
        cursors = cursors.take(active)
        if not len(nodes):
            break
    fallback_nodes = np.flatnonzero(~has_char_edge)
    targets = next_nodes.take(fallback_nodes)
    if len(trie.fallbacks) == 1:
        for consumed in range(1, char_widths.max()):
            targets = np.where(
                char_widths.take(fallback_nodes) > consumed,
                next_nodes.take(targets),
                targets,
            )
    return [
        (
            fallback_nodes,
            trie.fallbacks.take(first_bytes.take(fallback_nodes), mode="clip"),
            targets,
        ),
        *layers,
    ]


@dataclass(frozen=True)
class SampledPath:
    """A path's edges, the log probability of each of its suffixes, and its Gumbel-perturbed log probability."""

    edges: np.ndarray
    suffixes: np.ndarray
    perturbed: float


_NO_PATH = SampledPath(np.zeros(0, np.int64), np.zeros(1), inf)


class GumbelSearch:
    """A* search for the paths of one text with the highest Gumbel-perturbed log probability (Gumbel-top-k).

    The result is a sample without replacement. Noise is sampled top-down: each set of paths in the priority queue is
    scored by its maximum perturbed value, which is Gumbel-distributed around the set's log mass. A set is either all
    paths with a given prefix, whose best path is a random walk from there, or those of them that differ from a sampled
    path, which is split at the next node when popped. Only the first few nodes are expanded, even for a long text.

    Few sets are ever popped, so prefixes are not materialized. A queue entry stores a sampled path, the length of the
    prefix shared with it and a ``branch``: the edges taken next, or None if it may diverge at any later point.
    """

    def __init__(
        self,
        lattice: Lattice,
        roots: np.ndarray,
        walks: Sequence[tuple[np.ndarray, np.ndarray]],
    ):
        """``roots`` holds the start node of each segment in a batch. Each of ``walks`` holds one path per segment."""
        self._lattice, self._walks = lattice, walks
        # Scalar access is much faster on a memoryview than on a NumPy array.
        self._roots = memoryview(roots)
        self._first_edges = memoryview(lattice.first_edges)
        self._targets = memoryview(lattice.targets)
        self._log_probs = memoryview(lattice.log_probs)
        self._random, self._numbers = Random(), count()

    def top(self, start: int, stop: int, seed: int) -> tuple[list[SampledPath], float]:
        """Return up to one sampled path per walk through a range of segments, and the best score left in the queue."""
        self._random.seed(seed)
        start_node = self._roots[start] if start < stop else _END
        heap = [
            (-self._gumbel(0), next(self._numbers), _NO_PATH, 0, (), start_node, start)
        ]
        samples = []
        while heap and len(samples) < len(self._walks):
            neg_score, _, base_path, depth, branch, node, segment = heappop(heap)
            if branch is None:
                self._split(heap, -neg_score, base_path, depth, node, segment)
                continue
            path = self._complete(
                base_path.edges[:depth],
                branch,
                node,
                segment,
                stop,
                len(samples),
                -neg_score,
            )
            samples.append(path)
            depth += len(branch)
            if (
                log_mass := _log_mass_excluding_path(
                    path.suffixes.item(0), path.suffixes.item(depth)
                )
            ) > -inf:
                score = _truncate_gumbel(self._gumbel(log_mass), path.perturbed)
                heappush(
                    heap,
                    (-score, next(self._numbers), path, depth, None, node, segment),
                )
        return samples, -heap[0][0] if heap else -inf

    def _complete(
        self,
        prefix: np.ndarray,
        branch: tuple[int, ...],
        node: int,
        segment: int,
        stop: int,
        walk_id: int,
        score: float,
    ) -> SampledPath:
        """Complete a path by sampling the rest of the current segment and copying later ones from an unused walk."""
        (edges, offsets), new_edges = self._walks[walk_id], list(branch)
        while node != _END:
            low = self._first_edges[node]
            high = self._first_edges[node + 1]
            edge_scores = list(map(self._gumbel, self._log_probs[low:high]))
            new_edges.append(low + edge_scores.index(max(edge_scores)))
            node = self._targets[new_edges[-1]]
        remaining_edges = edges[
            offsets.item(min(segment + 1, stop)) : offsets.item(stop)
        ]
        path = np.concatenate([prefix, np.array(new_edges, np.int64), remaining_edges])
        suffix_logps = np.zeros(len(path) + 1)
        np.add.accumulate(
            self._lattice.log_probs.take(path)[::-1], out=suffix_logps[1:]
        )
        return SampledPath(path, suffix_logps[::-1], score)

    def _split(
        self,
        heap: list[tuple],
        bound: float,
        base_path: SampledPath,
        depth: int,
        node: int,
        segment: int,
    ) -> None:
        """Follow a sampled path until the best alternative, whose score is ``bound``, diverges from it.

        At each node, the alternatives are partitioned into one set per diverging edge, plus one for paths that diverge
        later. One set, sampled by mass, contains the best path. The rest are queued with scores below the bound.
        """
        first_edges = self._first_edges
        targets = self._targets
        log_probs = self._log_probs
        edges = memoryview(base_path.edges)
        suffix_logps = memoryview(base_path.suffixes)
        path_logp = suffix_logps[0]
        uniform = self._random.random
        counter = self._numbers
        while True:
            if node == _END:
                node = self._roots[segment + 1]
                segment = segment + 1
            base_edge = edges[depth]
            prefix_logp = path_logp - suffix_logps[depth]
            subsets = []
            for edge in range(first_edges[node], first_edges[node + 1]):
                logp = (
                    _log_mass_excluding_path(path_logp, suffix_logps[depth + 1])
                    if edge == base_edge
                    else prefix_logp + log_probs[edge]
                )
                if logp > -inf:
                    subsets.append((edge, logp, uniform()))
            best_edge, best_score = None, -inf
            for edge, logp, _ in subsets:
                if (score := _gumbel_quantile(logp, uniform())) > best_score:
                    best_edge, best_score = edge, score
            for edge, logp, uniform_sample in subsets:
                if edge == base_edge == best_edge:
                    continue
                score = (
                    bound
                    if edge == best_edge
                    else _truncate_gumbel(_gumbel_quantile(logp, uniform_sample), bound)
                )
                prefix_length, branch = (
                    (depth + 1, None) if edge == base_edge else (depth, (edge,))
                )
                heappush(
                    heap,
                    (
                        -score,
                        next(counter),
                        base_path,
                        prefix_length,
                        branch,
                        targets[edge],
                        segment,
                    ),
                )
            if best_edge != base_edge:
                return
            depth, node = depth + 1, targets[base_edge]

    def _gumbel(self, location: float) -> float:
        return _gumbel_quantile(location, self._random.random())


def _gumbel_quantile(location: float, probability: float) -> float:
    return location - log(-log(probability or 0.5))


def _truncate_gumbel(value: float, bound: float) -> float:
    """Convert a Gumbel sample into one conditioned on not exceeding ``bound``."""
    return (
        value - log1p(exp(value - bound))
        if value < bound
        else bound - log1p(exp(bound - value))
    )


def _log_mass_excluding_path(path_logp: float, suffix_logp: float) -> float:
    """Return the log of the total probability of all paths that differ from a given path only within its suffix."""
    return (
        path_logp - suffix_logp + log(-expm1(suffix_logp)) if suffix_logp < 0 else -inf
    )
