"""Prose made up for the tests."""


def prose(rng, n):
    """Invented words without meaning."""
    return " ".join("".join(rng.choices("abdeinorst", k=rng.randint(2, 8))) for _ in range(n))
