"""Documents that the tests make up: odd rows beside ordinary ones."""

from __future__ import annotations

import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too; this runs before the session starts.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_tokens string, a string"
SYLLABLES = "ba ce di fo gu la me ni po ru sta tre vil kon zer".split()


def prose(seed: int, words: int) -> list[str]:
    """Made-up words that hardly ever repeat in the same order."""
    r = random.Random(seed)
    return ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words)]


def table(spark, texts: dict[int, str | None] | list[tuple[int, str | None]]):
    """Documents with columns whose names the operators use themselves."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, None, None, "x", "x", "x") for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    return {
        1: None, 2: "", 3: " \n\t ", 4: "one", 5: "Ünïcödé ŝtraße, 日本語 🙂 ½ ² it's 12345!",
        6: " ".join(prose(1, 60_000)), 7: "x" * 5000, 8: "a\r\nb\x0bc\x85d e <|endoftext|> f",
        9: " ".join(prose(2, 300)), 10: " ".join(prose(2, 300)), 11: "\n".join([" ".join(prose(3, 12))] * 9),
    }


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
