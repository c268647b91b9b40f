"""Synthetic text for tests. The random generator is seeded, so the output is deterministic."""

import random

SYLLABLES = {
    "north": "ka ri sko lund vik en ar hol berg".split(),
    "south": "ma lo pe ción ta qui do ña ble".split(),
    "east": "да ни ков ро сла ми те жу".split(),
}


def generate_text(seed, num_words=200, language="north"):
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.toArrow().to_pylist()}
