"""Made-up texts and rows for the tests of corpus preparation."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string"

# Common words and syllables of two made-up languages.
LANGUAGES = {
    "en": (["the", "of", "and", "to", "in", "is", "that"], ["th", "ing", "er", "ou", "wh", "ly", "st"]),
    "es": (["de", "la", "que", "el", "en", "los", "una"], ["ción", "ado", "ñe", "mente", "ll", "ga", "ó"]),
}


def prose(lang: str, words: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    common, parts = LANGUAGES[lang]
    made = [rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices(parts, k=rng.randint(2, 4)))
            for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 12]) + "." for i in range(0, words, 12))


ODD_TEXTS = [None, "", " \n\t ", "word", "***", "a b", "\x00", "é" * 3000, "same same " * 2000]


def documents(spark, texts, langs=None, sources=None):
    """A documents table; ``n_words`` and ``kept`` clash with names that operators use."""
    langs, sources = langs or ["en"] * len(texts), sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, a, b, len(t or ""), "x", "y") for i, (t, a, b) in
                                  enumerate(zip(texts, langs, sources))], SCHEMA)
