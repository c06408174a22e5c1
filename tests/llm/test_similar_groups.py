"""Groups of similar texts that are too far from their common source to be linked through it.
All texts are made up for the tests."""

import random

from palate.llm.near_duplicates import near_duplicates


def _shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_families_around_one_text_match_brute_force(spark):
    draw = random.Random(3)
    source = [f"word{i}" for i in range(300)]
    texts = [" ".join(source)]
    for family in range(12):
        version = source.copy()
        for at in draw.sample(range(300), 9):
            version[at] = f"family{family}x{at}"
        for member in range(5):
            copy = version.copy()
            for at in draw.sample(range(300), draw.choice([1, 3, 5])):
                copy[at] = f"member{family}x{member}x{at}"
            texts.append(" ".join(copy))
    sets = [_shingles(text) for text in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    assert 10 < len(set(component)) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["id"]: r["component_id"] for r in near_duplicates(docs).collect()} == dict(enumerate(component))
