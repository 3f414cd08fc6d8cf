"""Small corpora for the tests, with exact and near copies, shared passages and odd rows. All texts are made up."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, size long, key string"


def corpus(seed: int = 3, n: int = 40) -> list[tuple]:
    """Rows of (doc_id, text, lang, source, size, key); the last two clash with names that operators use inside."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefghijklmnoprstuvwéñ") for _ in range(rng.randint(2, 9))) for _ in range(500)]
    say = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    shared = say(90)
    texts = [None, "", " \n\t ", "one two", "One  TWO", "a b c d e", "A b\tc d e"]
    for _ in range(n):
        words = say(rng.randint(1, 300))
        if rng.random() < 0.4:
            words[len(words) // 2 : len(words) // 2] = shared[: rng.choice([30, 34, 35, 60, 90])]
        texts.append(rng.choice([" ", "\n"]).join(words))
        if rng.random() < 0.3:
            copy = words[:]
            for _ in range(rng.choice([0, 1, 3, 12])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [" ".join(say(3000)), "same " * 200, texts[-1]]
    return [(i, t, "en", rng.choice(["a", "b", None]), 1, "k") for i, t in enumerate(texts)]
