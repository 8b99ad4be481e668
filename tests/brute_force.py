"""Brute-force reference implementations for checking results on small inputs."""

import math
import re
import statistics
from collections import Counter, defaultdict
from itertools import combinations


def is_valid_number(number):
    return number is not None and not math.isnan(number)


def rank_by_score(scores, limit=None):
    """Return (rank, item, score) tuples by descending score, breaking ties by ascending item."""
    ranked_items = sorted(scores, key=lambda item: (-scores[item], item))[:limit]
    return [
        (rank, item, scores[item]) for rank, item in enumerate(ranked_items, start=1)
    ]


def itemset_counts(baskets):
    return Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )


def cosine_similarities(texts, stop_words=()):
    """Return TF-IDF cosine similarities as scores[a][b], given a mapping of IDs to texts."""
    term_counts = {
        key: Counter(
            t for t in re.findall(r"\w\w+", (text or "").lower()) if t not in stop_words
        )
        for key, text in texts.items()
    }
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    vectors = {}
    for key, terms in term_counts.items():
        tfidf = {
            t: n * (math.log((1 + len(texts)) / (1 + doc_freq[t])) + 1)
            for t, n in terms.items()
        }
        vectors[key] = {
            term: weight / math.hypot(*tfidf.values()) for term, weight in tfidf.items()
        }
    return {
        a: {
            b: round(float(sum(w * y.get(t, 0) for t, w in x.items())), 9)
            for b, y in vectors.items()
        }
        for a, x in vectors.items()
    }


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    root = {node: node for node in nodes}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def rating_cells(movies, ratings, rare_threshold):
    """Build the mean rating matrix cells[user][title] from movie and rating tuples."""
    title_by_id = {movie[0]: movie[1] for movie in movies}
    movie_counts = Counter(rating[1] for rating in ratings)
    title_counts = Counter()
    for movie_id, title in title_by_id.items():
        title_counts[title] += max(1, movie_counts[movie_id])
    user_ratings = defaultdict(lambda: defaultdict(list))
    for user, movie_id, rating, *_ in ratings:
        if (
            user is not None
            and is_valid_number(rating)
            and title_counts[title_by_id.get(movie_id)] > rare_threshold
        ):
            user_ratings[user][title_by_id[movie_id]].append(rating)
    return {
        u: {t: statistics.fmean(r) for t, r in titles.items()}
        for u, titles in user_ratings.items()
    }


def transpose(cells):
    columns = defaultdict(dict)
    for row, values in cells.items():
        for column, value in values.items():
            columns[column][row] = value
    return dict(columns)


def overlap_and_pearson(first, second):
    common_keys = first.keys() & second.keys()
    x = [first[key] for key in common_keys]
    y = [second[key] for key in common_keys]
    return len(common_keys), (
        statistics.correlation(x, y) if min(len(set(x)), len(set(y))) > 1 else None
    )


def neighbors(cells, user, thresholds):
    """Return {neighbor: (shared title count, correlation)} for users who meet the thresholds."""
    similarities = {
        other: overlap_and_pearson(cells[user], cells[other]) for other in cells
    }
    return {
        other: (overlap, correlation)
        for other, (overlap, correlation) in similarities.items()
        if other != user
        and overlap > thresholds.shared_above
        and overlap * 100 > len(cells[user]) * thresholds.percent_above
        and correlation is not None
        and round(correlation, 9) >= thresholds.min_correlation
    }


def movie_scores(movies, ratings, neighbor_stats, score_threshold):
    catalog_ids = {movie[0] for movie in movies}
    weighted_ratings = defaultdict(list)
    for user, movie_id, rating, *_ in ratings:
        if (
            user in neighbor_stats
            and movie_id in catalog_ids
            and is_valid_number(rating)
        ):
            weighted_ratings[movie_id].append(neighbor_stats[user][1] * rating)
    scores = {
        movie_id: round(statistics.fmean(values), 9)
        for movie_id, values in weighted_ratings.items()
    }
    return {
        movie_id: score for movie_id, score in scores.items() if score > score_threshold
    }
