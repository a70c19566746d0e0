"""Brute-force reference implementations of the metrics, which compare every pair of rows."""

import numpy as np


def pairwise_score_differences(p, label):
    return (p[label == 1][:, None] - p[label == 0]).ravel()


def pairwise_auc(p, label):
    diffs = pairwise_score_differences(p, label)
    return (np.sign(diffs).mean() + 1) / 2 if len(diffs) else 0.5


def exact_digamma(n):
    return (
        np.concatenate([[0], np.cumsum(1 / np.arange(1, np.max(n) + 1))])[n - 1]
        - np.euler_gamma
    )


def knn_mutual_information(values, labels):
    class_sizes = np.bincount(labels, minlength=2)[labels]
    values, labels, class_sizes = (
        a[class_sizes > 1] for a in (values, labels, class_sizes)
    )
    distances = np.abs(values[:, None] - values)
    k = np.minimum(3, class_sizes - 1)
    same_class_distances = np.sort(
        np.where(labels[:, None] == labels, distances, np.inf), axis=1
    )
    n_neighbors = (distances < same_class_distances[np.arange(len(k)), k][:, None]).sum(
        axis=1
    )
    terms = exact_digamma(k) - exact_digamma(class_sizes) - exact_digamma(n_neighbors)
    return len(values), max(exact_digamma(len(values)) + terms.mean(), 0)


def find_best_threshold(p, label):
    best_threshold, best_score = 0.5, 0
    for threshold in np.arange(35, 66) / 100:
        predicted = p > threshold
        accuracy = (predicted == label).mean()
        positive_rate = predicted.mean()
        if 0 < positive_rate < 1 and accuracy < 1:
            fee_term = 0.0012 * len(p) / (predicted != label).sum()
            if (
                score := accuracy - fee_term - 0.2 * abs(positive_rate - 0.5)
            ) > best_score:
                best_threshold, best_score = threshold, score
    return best_threshold
