"""Synthetic text for testing the training-data operators."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string"

FUNCTION_WORDS = "the of and to a in is that it for".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(draw: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(draw.choices("abcdeéfghiklmnoprstuß", k=draw.randint(4, 11)))
        for _ in range(count)
    ]


def random_prose(draw: random.Random, lines: int = 4, line_words: int = 30) -> str:
    """Generate sentence-like lines of random words and stop words."""

    def generate_line() -> str:
        content_words = random_words(draw, line_words)
        words = [
            draw.choice(FUNCTION_WORDS) if draw.random() < 0.4 else word
            for word in content_words
        ]
        return " ".join(words).capitalize() + "."

    return "\n".join(generate_line() for _ in range(lines))


def random_junk(draw: random.Random) -> str:
    """Generate low-quality text using one of four kinds of corruption."""
    words = random_prose(draw).split()
    return draw.choice(
        [
            " ".join(word + draw.choice("#$%&*") * 3 for word in words),
            " | ".join(word for word in words if len(word) > 4),
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word for word in words[:10] for _ in range(7)),
        ]
    )


def replace_random_words(
    draw: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions."""
    words = list(words)
    for replacement in random_words(draw, num_edits):
        words[draw.randrange(len(words))] = replacement
    return words
