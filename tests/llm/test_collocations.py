import random
import re
from collections import Counter

from veloplan.llm.collocations import collocations


def _brute(rows, least, most):
    result = []
    for lang in {lang or "und" for _, lang, _ in rows}:
        f = Counter()
        for _, own, text in rows:
            if (own or "und") != lang:
                continue
            text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
            for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
                words = re.findall("[^ \t]+", piece)
                f.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        within = {q for p, c in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[q := p[i : i + k]] <= c}
        found = []
        for p, a in often.items():
            if p not in within:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(result)


def _rows(rng, number):
    words = "the of river bank New York city hall Zażółć 東京 a b c".split()
    phrases = ["New York city hall", "river bank", "a a a a a a", "of the"]
    rows = []
    for i in range(number):
        picks = [rng.choice(phrases) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        rows.append((i, rng.choice(["en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  ", " "]) for w in picks)))
    return rows + [(None, "en", None), (7, "fr", ""), (7, "fr", ", . !"), (8, "en", "x" * 100_000 + " river bank"), (8, "it", "una volta")]


def test_equals_brute_force(spark):
    rows = _rows(random.Random(4), 400)
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "doc_id long, lang string, text string, n long, words string").repartition(5)
    for least, most in ((5, 2000), (12, 10)):
        got = sorted(map(tuple, collocations(docs, least=least, most=most).collect()))
        assert got == _brute(rows, least, most)


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([(1, "en", "one two")], "doc_id long, lang string, text string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0
