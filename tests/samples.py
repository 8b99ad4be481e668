"""Small synthetic datasets with known structure, hot keys and edge-case rows."""

import random
from datetime import datetime, timedelta

import numpy as np

NAN = float("nan")


def rating_log(users=150, movies=24, seed=1):
    """Generate catalog and rating tuples from a rank-2 latent factor model.

    Movies 1 and 2 share a title, every user rates movie 0, the last movie is unrated, and movie
    9999 is not in the catalog. Some user IDs exceed 32 bits.
    """
    rng = np.random.default_rng(seed)
    catalog = [(m, f"Title {1 if m == 2 else m}", None) for m in range(movies + 1)]
    movie_factors = rng.normal(0, 0.8, (movies, 2))
    rows = []
    for user_idx in range(users):
        user = user_idx + (5_000_000_000 if user_idx % 7 == 0 else 0)
        user_factors = rng.normal(0, 0.8, 2)
        bias = rng.normal(0, 0.3)
        activity = rng.uniform(0.05, 1.2)
        for movie in range(movies):
            if movie == 0 or rng.random() < activity * (1 - 0.9 * movie / movies):
                for _ in range(3 if rng.random() < 0.02 else 1):
                    score = (
                        3.2
                        + bias
                        + user_factors @ movie_factors[movie]
                        + rng.normal(0, 0.25)
                    )
                    rated_at = datetime(2022, 1, 1) + timedelta(
                        days=int(rng.integers(0, 20)) * 50
                    )
                    rows.append(
                        (
                            user,
                            movie,
                            float(np.clip(round(score * 2) / 2, 0.5, 5)),
                            rated_at,
                        )
                    )
    rows += rows[:15]
    rows += [
        (None, 0, 4.0, None),
        (3, 9999, 5.0, None),
        (4, 5, NAN, None),
        (5, 7, None, None),
    ]
    rows += [(6, 3, 10.0, None), (8, 4, -1.0, None), (9, 4, 3.25, None)]
    # This user's mean rating is 10/3 for every title: zero variance, but inexact float sums.
    rows += [
        (-1, movie, rating, None)
        for movie in (0, 3, 4, 5, 6)
        for rating in (3.0, 3.0, 4.0)
    ]
    return catalog, rows


def make_overviews(count=120, seed=2):
    """Generate synthetic movie overviews as {row_no: text}.

    Includes topic clusters, a chain of overlapping texts and a high-frequency term. A third of
    the texts are duplicates after normalization. Two templates are repeated with unique terms
    appended, and one of them also appears on its own.
    """
    rng = random.Random(seed)
    texts = [None, "", "The of", "x ?", "Café Ünï 東京 a_1", "café ünï"]
    texts += [" ".join(f"saga{n + offset}" for offset in range(6)) for n in range(12)]
    texts += ["Pending plot", *(f"Pending plot code{n}" for n in range(4))]
    texts += ["Lost reel" + f" tag{n}" * (1 + n % 2) for n in range(4)] + [
        "solitary words"
    ]
    texts += [
        rng.choice(["Hot topic w1_1 w2_2", "hot, TOPIC; the w2_2 w1_1"])
        for _ in range(count // 3)
    ]
    while len(texts) < count:
        topic = rng.randrange(4)
        words = [
            f"w{topic}_{int(rng.paretovariate(0.6)) % 40}"
            for _ in range(rng.randint(1, 25))
        ]
        texts.append(" ".join(words + ["everywhere"] * rng.choice([0, 1, 1, 9])))
    rng.shuffle(texts)
    return {3 * i + 1: text for i, text in enumerate(texts)}


def make_purchase_log(count=400, seed=3):
    """Generate three months of raw purchase tuples, including duplicates and invalid rows."""
    rng = random.Random(seed)
    rows = [
        (
            rng.randrange(40),
            rng.choice([0, 0, 0, 1, 2, 10]),
            rng.randrange(2),
            _random_purchase_time(rng),
        )
        for _ in range(count)
    ]
    invalid_rows = [
        (None, 1, 1, rows[0][3]),
        (1, None, 1, rows[0][3]),
        (1, 1, 1, "2023-02-30 10:00:00"),
    ]
    rows += rows[:20] + invalid_rows
    rng.shuffle(rows)
    return rows


def _random_purchase_time(rng):
    return f"2023-0{rng.randint(1, 3)}-{rng.randint(10, 28)} 02:30:00"
