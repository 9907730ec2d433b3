"""Spelling variants, prefix tries and page texts against plain restatements, on small invented rows with odd ones among them."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from forcelab.llm import page_text, prefixes, spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_document_words(spark):
    texts = ["Tea TEA  ÉTÉ été naïve x2y", None, "", "Ünder中wood-AB", "a" * 70000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = Counter()
    for row in spelling.document_words(docs).collect():
        got[row.doc_id, row.word] += row.times
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    assert got == Counter((i, lower(w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def test_spelling_variants_match_brute_force(spark):
    long = "".join(chr(97 + i * i % 26) for i in range(3000))
    counts = {"harbour": 40, "harbor": 20, "harbur": 9, "harbr": 2, "hxrbour": 3, "arbour": 5, "lantern": 7, "lanterm": 7, "laterm": 3, "émigré": 8, "emigré": 4,
              "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "中文字符号": 5, "中文字号": 2, long: 9, long[:900] + long[901:]: 4, long[:5] + "é" + long[6:]: 2, "x" * 64: 2, "x" * 65: 4}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")], "word string, n int, form string").repartition(3)
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    got = {tuple(r) for r in spelling.group_variants(words).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert spelling.group_variants(words.limit(0)).count() == 0


def trie(conversations):
    """Nodes of the prefix trie, from all beginnings of all conversations."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("shards", ["1", "7", "60"])
def test_prefix_trie(spark, shards):
    """Made-up chats: many are alike, some are long, empty or without turns, and turn numbers or texts are missing."""
    chats = {c: tuple(("user" if t % 2 == 0 else "assistant", f"say {c // 5 ** (3 - t)} now" if t < 4 else "bye") for t in range(c % 6)) for c in range(90)}
    chats |= {c: (("user", "the same words"), ("assistant", "yes")) for c in range(200, 420)}
    chats |= {1000: tuple(("user", "again") for _ in range(150)), 1001: tuple(("user", "again") for _ in range(151)), -3: (("", ""),), 10 ** 12: (("user", "say"),)}
    rows = [(c, t if t else None, r or None, x or None, 7) for c, turns in chats.items() for t, (r, x) in enumerate(turns)] + [(None, 1, "user", "lost", 7)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int").repartition(5)
    members = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        assert Counter(tuple(r) for r in prefixes.prefix_trie(turns, members).collect()) == Counter(trie(chats))
        assert prefixes.prefix_trie(turns.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def texts_of(html):
    return [b.text for b in page_text.candidates(html)]


def test_page_blocks():
    assert texts_of("<p>Tea &amp;\n caf&eacute;&nbsp;<b>bo</b>ld<br>next<p>two<script>x='</p>'</script><ul><li>a<li>b</ul>") == ["Tea & café bold next", "two", "a", "b"]
    assert texts_of("<nav>x</nav><div class='post'>kept</div><div class=\"side-bar sidebar\">x</div><form>x</form><footer>x") == ["kept"]
    assert texts_of("<p>out</p><article><header><h1>T</h1></header>in<div id=comments>x</div><article>reply</article></article>out") == ["T", "in"]
    assert texts_of("<ul><li><a>Home</a><li><a>News</a><li><a>Shop</a></ul><main><p>m</p></main>") == ["m"]
    assert texts_of("<ul><li><a>Home</a><li><a>News</a><li><a>Shop</a></ul>a < b") == ["a < b"]
    assert texts_of("<div class='content-with-sidebar'><p title='a>b'>y</div></p><!-- <p>no") == ["y"]
    assert texts_of("") == texts_of("<br>") == texts_of("<script>never closed") == []


def test_site_furniture(spark):
    """Invented pages: a notice without a telling name stands on all pages of a site; one article is stored under many addresses."""
    notice = "<div class='k7'>Our shop moves to Hill Street {}.</div>"
    pages = [(i, f"https://a.example/{i}", f"{notice.format(i)}<div><p>Story {'x' * i} begins.</p><p>Same ending.</p></div>", 1) for i in range(1, 31)]
    pages += [(100 + i, f"https://b.example/{i}?copy", f"{notice.format(i)}<div><p>One story.</p></div>", 1) for i in range(30)]
    pages += [(200, None, "<p>" + "long text " * 50000, 1), (201, "no address", None, 1), (202, "https://c.example", "", 1), (202, "https://c.example", "", 1)]
    table = spark.createDataFrame(pages, "page_id int, url string, html string, furniture int").repartition(4)
    got = {r.page_id: r.text for r in page_text.extract_text(table).collect()}
    assert page_text.extract_text(table).columns == ["page_id", "url", "furniture", "text"]
    assert all(got[i] == f"Story {'x' * i} begins. Same ending." for i in range(1, 31))
    assert all("One story." in got[100 + i] for i in range(30))
    assert got[200] == " ".join(["long text"] * 50000) and got[201] == got[202] == ""
    assert page_text.extract_text(table).count() == len(pages) and page_text.extract_text(table.limit(0)).count() == 0
