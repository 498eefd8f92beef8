"""Sampling distinct segmentations with the Gumbel top-k trick (Kool et al., 2019).

If every segmentation's log-probability is perturbed by Gumbel noise, the top k are a sample
without replacement. A* search finds them without enumerating the others. The backward pass makes
its heuristic exact, and noise is sampled top-down: a set of segmentations gets the maximum Gumbel
value of its members, which cannot exceed that of its parent set.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from starmart.llm.piece_lattice import Lattice


@dataclass(frozen=True)
class Sample:
    """A sampled segmentation.

    ``log_inclusion`` is the log-probability of being in the top k, given the noise of all other
    segmentations. Weighting each sample by its probability divided by its inclusion probability
    gives unbiased estimates of expectations.
    """

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


@dataclass(order=True)
class _Hypothesis:
    """The segmentations that start with ``prefix`` and whose next edge is not in ``tried``."""

    negated_score: float
    prefix: np.ndarray = field(compare=False)
    log_prob: float = field(compare=False)
    tried: tuple[int, ...] = field(compare=False)


class _SearchState:
    """The A* search state for one text, with ``agenda`` as its priority queue.

    The best child of a hypothesis inherits its perturbed score and would be expanded next, so each
    hypothesis is extended to the end of the text in one step and only its siblings are queued.
    """

    def __init__(self, lattice: Lattice, seed: int, k: int) -> None:
        self.lattice = lattice
        self.k = k
        self.random = np.random.default_rng(seed)
        self.agenda: list[_Hypothesis] = []
        self.found: list[tuple[np.ndarray, float]] = []
        self.prefix, self.log_prob, self.score = (
            np.empty(0, np.intp),
            0.0,
            self.random.gumbel(),
        )

    def finish(self, suffix: np.ndarray) -> None:
        """Record the path completed by ``suffix`` and queue its highest-scoring branches."""
        path = np.concatenate([self.prefix, suffix])
        edge_log_probs = self.lattice.log_prob[suffix]
        prefix_log_probs = self.log_prob + edge_log_probs.cumsum() - edge_log_probs
        self.found.append((path, self.log_prob + edge_log_probs.sum()))
        with np.errstate(divide="ignore"):
            scores = prefix_log_probs + np.log(
                -np.expm1(edge_log_probs)
                / self.random.standard_exponential(len(suffix))
            )
        n_branches = min(len(suffix), self.k + 1 - len(self.found))
        for i in (
            np.argpartition(scores, -n_branches)[-n_branches:].tolist()
            if n_branches
            else ()
        ):
            self._push(
                scores[i],
                path[: len(self.prefix) + i],
                prefix_log_probs[i],
                (suffix[i],),
            )

    def advance(self) -> bool:
        """Extend the best queued branch by its best edge. Return False if the search is done."""
        if len(self.found) == self.k or not self.agenda:
            return False
        branch = heapq.heappop(self.agenda)
        edges = sorted(
            set(self.lattice.alternatives(branch.tried[0])) - set(branch.tried)
        )
        scores = (
            branch.log_prob
            + self.lattice.log_prob[edges]
            + self.random.gumbel(size=len(edges))
        )
        *siblings, (_, best_edge) = sorted(zip(scores.tolist(), edges))
        self.score, self.prefix = -branch.negated_score, np.append(
            branch.prefix, best_edge
        )
        self.log_prob = branch.log_prob + self.lattice.log_prob[best_edge]
        if siblings:
            log_mass = np.logaddexp.reduce(
                self.lattice.log_prob[[edge for _, edge in siblings]]
            )
            score = branch.log_prob + log_mass + self.random.gumbel()
            self._push(
                score, branch.prefix, branch.log_prob, (*branch.tried, best_edge)
            )
        return True

    def samples(self) -> list[Sample]:
        threshold = -self.agenda[0].negated_score if self.agenda else -math.inf
        return [
            Sample(
                self.lattice.piece[path],
                log_prob,
                _gumbel_log_survival(log_prob - threshold),
            )
            for path, log_prob in self.found
        ]

    def _push(
        self, score: float, prefix: np.ndarray, log_prob: float, tried: tuple
    ) -> None:
        """Queue a branch, with its Gumbel value truncated at that of the current hypothesis."""
        if score > -math.inf:
            negated_score = np.logaddexp(-self.score, -score)
            heapq.heappush(
                self.agenda, _Hypothesis(negated_score, prefix, log_prob, tried)
            )


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that a standard Gumbel variable exceeds ``-margin``."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def gumbel_top_k(lattice: Lattice, seeds: Sequence[int], k: int) -> list[list[Sample]]:
    """Return ``k`` distinct segmentations per text in sampling order, or all if it has fewer."""
    bounds = lattice.text_bounds
    searches = [_SearchState(lattice, seed, k) for seed in seeds]
    active, uniforms = dict(enumerate(searches)), np.empty(bounds[-1])
    while active:
        start_offsets = bounds[1:].copy()
        for text_id, search in active.items():
            start_offsets[text_id] = (
                bounds[text_id] + lattice.length[search.prefix].sum()
            )
            search.random.random(
                out=uniforms[start_offsets[text_id] : bounds[text_id + 1]]
            )
        suffixes = lattice.complete(start_offsets, uniforms)
        for text_id, search in active.items():
            search.finish(suffixes[text_id])
        active = {
            text_id: search for text_id, search in active.items() if search.advance()
        }
    return [search.samples() for search in searches]
