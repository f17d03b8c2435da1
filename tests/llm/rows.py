"""Small document tables for the corpus operators. All texts are made up for the tests."""

import random

SHAPE = "doc_id long, text string, source string, score string, copies int"


def odd_documents(spark, seed=1):
    """Nulls, empty and blank texts, repeats, near copies, shared passages and clashing column names."""
    draw = random.Random(seed)
    words = ["ab", "The", "né", "x1", "日本", "of", "Cat", "dog.", "runs", "far"]

    def text(n):
        return " ".join(draw.choice(words) + str(draw.randrange(30)) for _ in range(n))

    passage, long = text(60), text(3000)
    texts = [None, "", "  \n\t ", "one", "One", "one", "two words", passage, f"{text(20)} {passage} {text(9)}", f"{passage} {text(5)}",
             long, long.upper().lower(), long + " end", "a" * 400, "ba" + "a" * 300, "same " * 130, "same " * 131]
    base = text(80).split(" ")
    for _ in range(12):
        base = list(base)
        base[draw.randrange(len(base))] = text(1)
        texts.append(" ".join(base))
    rows = [(i, t, draw.choice(["s1", "s2", "ü", None]), "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SHAPE)


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]
