"""Dataset manifest, filter interactions and page texts, against plain Python versions of the same rules."""

import hashlib
import random
import zlib
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starwright.llm import audit, jobs, merkle, pages, transducer

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of some nodes, and the siblings of each of them, level by level."""
    below = [[i] for i in range(len(nodes))]
    paths = [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for k in runs:
            for j, leaves in enumerate(below[k : k + 16]):
                for leaf in leaves:
                    paths[leaf].append(("".join(nodes[k : k + j]), "".join(nodes[k + j + 1 : k + 16])))
        nodes, below = [sha(*nodes[k : k + 16]) for k in runs], [sum(below[k : k + 16], []) for k in runs]
    return nodes[0], paths


def test_manifest_equals_a_tree_built_in_one_place(spark):
    sizes = {None: 1, "a": 16, "b": 17, "c": 257, "d": 4100, "é": 2}
    rows = [(g, i, sha(str(g), str(i)), "x") for g, n in sizes.items() for i in range(n)] + [("é", 1, sha("é", "1"), "x")]
    random.Random(1).shuffle(rows)
    got = merkle.manifest(spark.createDataFrame(rows, "g string, o long, leaf string, path string"), "g", "o", "leaf").collect()
    want, subroots = [], []
    for g in sizes:
        leaves = sorted(r[1:3] for r in rows if r[0] == g)
        subroot, paths = climb([leaf for _, leaf in leaves])
        subroots.append(subroot)
        want += [(g, o, leaf, p, subroot) for (o, leaf), p in zip(leaves, paths)]
    root, above = climb(subroots)
    above = dict(zip(sizes, above))
    want = [(g, o, leaf, p + above[g], s, root) for g, o, leaf, p, s in want]
    assert sorted(((r.g, r.o, r.leaf, [tuple(x) for x in r.path], r.subroot, r.root) for r in got), key=str) == sorted(want, key=str)


def test_manifest_finds_changed_texts(spark, tmp_path):
    rows = [(i, t, None, "s", 1) for i, t in enumerate(["Äb", None, "", "UPPER", "lower", "X"] * 5)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.dataset_manifest(spark, str(tmp_path)).collect()
    every_fifth = {i for i in range(30) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert {r.doc_id for r in got if not r.verified} == {i for i in every_fifth if rows[i][1] in ("UPPER", "X")}
    empty = spark.createDataFrame([], "g string, o long, leaf string")
    assert merkle.manifest(empty, "g", "o", "leaf").collect() == []


def plain(text):
    words = (text or "").encode().split()
    text = text or ""
    return [len(words), len(set(words)), sum("A" <= c <= "Z" for c in text), len(text), sum(c in "#$%&*|" for c in text)]


def test_transducer_counts_like_plain_python(monkeypatch):
    draw = random.Random(2)
    words = ["a", "b", "é", "€uro", "ABC", "x" * 70 + "1", "x" * 70 + "2", "#", "\x1c", " ", "long-word-of-25-characters", "😀"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "", "\n", "\t \v"]) for _ in range(draw.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "word", "\n\n"]
    want = [plain(t) for t in texts]
    array = pa.array(texts, pa.string())
    assert transducer.measure(array).tolist() == want
    assert transducer.measure(array.slice(7, 100)).tolist() == want[7:107]
    assert transducer.measure(array.slice(0, 0)).tolist() == []
    monkeypatch.setattr(transducer, "BLOCK", 50)
    monkeypatch.setattr(transducer, "_POWERS", {})
    assert transducer.measure(array).tolist() == want


def test_spans_with_one_hash_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(transducer, "mixed", lambda x: np.zeros_like(x))
    assert transducer.measure(pa.array(["a b a c bb b", "a a"])).tolist() == [[6, 4, 0, 12, 0], [2, 1, 0, 3, 0]]


def test_filter_interactions_follow_each_order(spark):
    long = " ".join(f"w{i}" for i in range(200))
    docs = [(1, long, "en"), (2, long, "en"), (3, "AB #", "en"), (3, "AB #", "en"), (4, "AB #", None), (5, "", ""), (6, None, "de"), (7, "a " * 300, "de")]
    labels = spark.createDataFrame([(2, 1, 0), (3, None, 1), (3, 1, 0), (99, 1, 1)], "doc_id long, quality int, toxic int")
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, mask string")
    fails = {1: "", 2: "E", 3: "ACD", 4: "ACDE", 5: "A", 6: "AE", 7: "B"}
    good, toxic = {2, 3}, {3}
    want = set()
    for part in ("", "en", "de"):
        ids = [i for i, _, lang in docs if (lang or "") == part]
        sums = {f: sum(120 // len(fails[i]) for i in ids if f in fails[i]) for f in "ABCDE"}
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order):
                out = [i for i in left if f in fails[i]]
                late = [i for i in ids if f in fails[i] and i not in left]
                left = [i for i in left if f not in fails[i]]
                alone = [i for i in ids if fails[i] == f]
                want.add((part, "".join(order), step + 1, len(left), len(out), len(late), len(alone),
                          sum(i in good for i in out), sum(i in toxic for i in out), sums[f]))
    got = [tuple(r) for r in audit.all_orders(audit.failure_counts(frame, labels)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert audit.all_orders(audit.failure_counts(frame.limit(0), labels)).collect() == []


@pytest.mark.parametrize(
    ("page", "declared", "text"),
    [
        ("", False, []),
        ("plain &lt;text&gt; &am &amp x", False, ["plain <text> &am & x"]),
        ("<body><nav>Menu</nav><article><h1>A</h1><p>b<br>c  d\n e<p><b>f</b>g</article><p>out</p>", True, ["A", "b c d e", "fg"]),
        ("<div class='site-header'>no</div><div class='with-sidebar'><p>yes</div><div id=cookieNotice>no</div>", False, ["yes"]),
        ("<article><header><h1>T</h1></header><p>t</p><div class=comments><article>me too</article></div></article>", True, ["T", "t"]),
        ("<script>if (a < b) '<p>no</p>'</script><!-- <p>no</p> --><p>yes<script>open <p>no", False, ["yes"]),
        ("<form><article><p>in a page-wide form</p></article><input></form><form>name</form>", True, ["in a page-wide form"]),
        ("<ul><li>1<li>2</ul></b></p>3 <p clas", False, ["1", "2", "3"]),
        ("<article></article><p>not in the empty article</p>", False, ["not in the empty article"]),
    ],
)
def test_lines_of_a_page(page, declared, text):
    assert pages.lines(page) == (declared, text)


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(300):
        a, b = (draw.sample(range(12), draw.randrange(12)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        in_a, in_b = pages.common_lines(a, b)
        assert len(in_a) == best[-1][-1] and [a[i] for i in in_a] == [b[j] for j in in_b]
        assert in_a == sorted(in_a) and in_b == sorted(in_b)
    assert pages.common_lines(["x", "x", "y"], ["x", "y", "y"]) == ([0, 2], [0, 1])


def test_lines_of_neighbouring_pages_go(spark):
    """Pages made up for the test: one site whose template no markup declares."""

    def page(*text):
        return "<div>Home</div><div>All topics</div>" + "".join(f"<p>{t}</p>" for t in text) + "<div>Written by us</div>"

    site = "http://site.example/"
    story = "a story long enough to outweigh the lines of the template around it"
    rows = [
        (1, site + "a/1", page("First " + story)), (2, site + "a/2?x=1", page("Second " + story, "Home")),
        (3, site + "a/3", page("Third " + story)), (4, site + "b", page("Third " + story)),
        (4, site + "b", page("Third " + story)), (5, "http://alone.example/", page("Only page")), (6, None, page("No address")),
        (7, site + "c", None), (8, site + "d", "<article>Home</article>"),
    ]
    got = pages.main_text(spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")).collect()
    around = "Home\nAll topics\n{}\nWritten by us"
    assert sorted((r.page_id, r.text) for r in got) == [
        (1, "First " + story), (2, f"Second {story}\nHome"), (3, "Third " + story), (4, "Third " + story), (4, "Third " + story),
        (5, around.format("Only page")), (6, around.format("No address")), (7, ""), (8, "Home"),
    ]
    assert pages.main_text(spark.createDataFrame([], "url string, html string")).select(F.col("text")).collect() == []


def test_text_beside_an_article_is_told_from_the_template(spark):
    """Pages made up for the test: headings stand above the declared articles, between lines that all pages have."""
    story = "a story long enough to outweigh the lines of the template around it, which no markup declares"
    page = "<div>Home</div><h1>{0}</h1><article><p>{0} {1}</p><p>Quoted by all</p></article><div>Written by us</div>"
    names = ["First", "Second", "Third", "Third"]
    rows = [(i, f"http://site.example/{n}", page.format(n, story)) for i, n in enumerate(names)]
    rows.append((4, "http://alone.example/", page.format("Alone", story)))
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        **{i: f"{n}\n{n} {story}\nQuoted by all" for i, n in enumerate(names)}, 4: f"Alone {story}\nQuoted by all"
    }
