"""A generative label model of voter outputs on toxic and non-toxic texts.

Given the true label, each voter depends on at most one other. The dependencies are the strong edges
of the maximum spanning tree over conditional mutual information (a Chow-Liu tree), which avoids
double-counting redundant voters. The model is fitted by expectation maximisation (EM) on the count
of each vote pattern, so its cost does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

ITERATIONS = 100
# Stop when the log-likelihood changes by less than this. Further iterations would only drift
# among models that fit the votes equally well.
TOLERANCE = 0.1
# Minimum normalised mutual information for two positively correlated voters to count as dependent.
MIN_DEPENDENCE = 0.1
# Pseudocount weight for additive smoothing, so that no probability is exactly 0 or 1.
SMOOTHING = 0.5
# Weight of the initial estimate in each iteration. It anchors the latent label to toxicity when
# there are no labelled texts.
PRIOR_WEIGHT = 0.03


@dataclass(frozen=True)
class LabelModel:
    """A pairwise vote model: ``joint[label, i, j, a, b]`` is P(label, vote_i = a, vote_j = b)."""

    joint: np.ndarray
    dependencies: list[tuple[int, int]]

    @property
    def single(self) -> np.ndarray:
        """Per-voter marginals: ``single[label, i, a]`` is P(label, vote_i = a)."""
        return self.joint[:, :, 0].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated precision of each voter, P(toxic | vote = 1)."""
        return self.single[1, :, 1] / self.single[:, :, 1].sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Conditional mutual information of each pair of voters, given the label."""
        marginals = self.single
        prior = marginals[:, 0].sum(axis=-1).reshape(2, 1, 1, 1, 1)
        independent_joint = (
            marginals[:, :, None, :, None] * marginals[:, None, :, None, :] / prior
        )
        return (self.joint * np.log(self.joint / independent_joint)).sum(axis=(0, 3, 4))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(toxic | votes) for each row of binary votes."""
        log_joint = self.evidence(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def evidence(self, votes: np.ndarray) -> np.ndarray:
        """Return log P(label, votes) for each row of votes, indexed by ``[label, row]``."""
        marginals = self.single
        parents = {child: parent for parent, child in self.dependencies}
        prior = marginals[:, 0].sum(axis=-1, keepdims=True)
        log_joint = np.log(prior)
        for voter, voter_votes in enumerate(votes.T):
            if (parent := parents.get(voter)) is None:
                likelihood = marginals[:, voter, voter_votes] / prior
            else:
                parent_votes = votes[:, parent]
                likelihood = (
                    self.joint[:, parent, voter, parent_votes, voter_votes]
                    / marginals[:, parent, parent_votes]
                )
            log_joint = log_joint + np.log(likelihood)
        return log_joint


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, precisions: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns, each with a text count and a label (NaN if unlabelled)."""
    initial_probs = 1 - np.prod(1 - votes * precisions, axis=1)
    probs = initial_probs
    prev_log_likelihood = -np.inf
    for _ in range(ITERATIONS):
        toxic = np.where(np.isnan(labels), probs, labels)
        joint = np.stack(
            [_count_vote_pairs(votes, counts * prob) for prob in (1 - toxic, toxic)]
        )
        joint += _prior_pseudocounts(precisions)
        joint /= joint[:, 0, 0].sum()
        model = LabelModel(joint, _find_dependencies(LabelModel(joint, [])))
        log_joint = model.evidence(votes)
        labelled_log_joint = np.where(labels == 1, log_joint[1], log_joint[0])
        log_likelihood = counts @ np.where(
            np.isnan(labels), np.logaddexp(*log_joint), labelled_log_joint
        )
        if abs(log_likelihood - prev_log_likelihood) < TOLERANCE:
            break
        prev_log_likelihood = log_likelihood
        probs = (1 - PRIOR_WEIGHT) * model.posterior(
            votes
        ) + PRIOR_WEIGHT * initial_probs
    return model


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    num_voters = votes.shape[1]
    one_hot = np.hstack([1 - votes, votes]).astype(float)
    return (
        ((one_hot.T * weights) @ one_hot)
        .reshape(2, num_voters, 2, num_voters)
        .transpose(1, 3, 0, 2)
    )


def _prior_pseudocounts(precisions: np.ndarray) -> np.ndarray:
    """Return pseudocounts for independent voters with low vote rates and the given precisions."""
    rates = 0.1 * np.stack([1 - precisions, precisions]).clip(0.01)
    vote_probs = np.stack([1 - rates, rates], axis=-1)
    return SMOOTHING * vote_probs[:, :, None, :, None] * vote_probs[:, None, :, None, :]


def _find_dependencies(model: LabelModel) -> list[tuple[int, int]]:
    marginals = model.single
    mutual_info = model.correlations
    entropy = -(
        marginals * np.log(marginals / marginals.sum(axis=-1, keepdims=True))
    ).sum(axis=(0, 2))
    chance_agreement = np.einsum(
        "li,lj->ij", marginals[:, :, 1], marginals[:, :, 1] / marginals.sum(axis=-1)
    )
    is_correlated = model.joint[:, :, :, 1, 1].sum(axis=0) > chance_agreement
    is_strong = is_correlated & (
        mutual_info >= MIN_DEPENDENCE * np.minimum.outer(entropy, entropy)
    )
    return [
        edge for edge in _max_spanning_tree(mutual_info * is_strong) if is_strong[edge]
    ]


def _max_spanning_tree(weights: np.ndarray) -> list[tuple[int, int]]:
    """Return the edges of a maximum spanning tree rooted at voter 0, using Prim's algorithm."""
    visited = np.arange(len(weights)) == 0
    edges = []
    while not visited.all():
        frontier_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = divmod(int(frontier_weights.argmax()), len(weights))
        edges.append((parent, child))
        visited[child] = True
    return edges
