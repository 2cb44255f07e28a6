"""Page text from invented pages, and line alignment against the usual table."""

import random

from tagtrail.llm import pages


def _length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def test_alignment_is_longest():
    rng = random.Random(9)
    for _ in range(500):
        a, b = (rng.choices("abcd", k=rng.randrange(12)) for _ in range(2))
        found = sorted(pages.shared_positions(a, b))
        rest = iter(b)
        assert len(found) == _length(a, b) and all(a[i] in rest for i in found)


def _text(page, *neighbours):
    return pages.main_text(pages.visible_lines(page), [pages.visible_lines(n) for n in neighbours])


def test_markup():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><article>";</script></head><body>
      <nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy!</div><header>Site</header>
      <article><h1>A &amp; B&nbsp;C</h1><p>One
        two<br>three <b>bo</b>ld 1 < 2<p title="a > b">Next</p><form><p>Mail</p></form>
        <div id='comments'><div>Reader</div><p>says</p></div><p>Last &lt;end&gt;</article><footer>&copy; me</footer></body></html>"""
    assert _text(page) == "A & B C\nOne two three bold 1 < 2\nNext\nLast <end>"
    assert _text("") == "" and _text("plain") == "plain"
    assert _text("<div class=sidebar>never closed<article><p>text") == "text"
    assert _text("<p>a<p title='never closed>b") == "a b"
    assert _text("<p class='headlines adapted'>kept</p>") == "kept"


def test_names_of_asides_are_whole():
    story = "<p>Story one</p><p>Story two</p>"
    assert _text(f'<article><div class="content no-sidebar">{story}</div></article>') == "Story one\nStory two"
    assert _text(f'<article><h2 id="related-work">Work</h2>{story}<h2 class="share">Share</h2></article>') == "Work\nStory one\nStory two\nShare"
    assert _text(f'<article>{story}<section id="share-of-trade">Trade</section></article>') == "Story one\nStory two\nTrade"
    assert _text(f'<article><p>Head</p><div class="widget">{story}<nav>Menu</nav><p class="ad">Buy</p></div></article>') == "Head\nStory one\nStory two"
    assert _text(f'<article>{story}<div class="x social-share">Tell</div><div role=navigation>Go</div></article>') == "Story one\nStory two"


def test_asides_end_without_end_tags():
    assert _text('<article><p class="notice">Note<p>Text</p><div>More</div></article>') == "Text\nMore"
    assert _text('<article><p class="notice">Note<h2>Head</h2>Text</article>') == "Head\nText"
    assert _text('<article><ul><li>One<li class="ad">Buy<ul><li>Now</ul><li>Two<li class="ad">Buy</ul>Text, more text</article>') == "One\nTwo\nText, more text"
    assert _text('<article>Text, more<section><div class="ad">Buy <b>now</section>End</article>') == "Text, more\nEnd"
    assert _text('<article>Some text <span class="ad">Buy <span>it</span> now</span> end</div></b></article><p>Out</p>') == "Some text\nend"


def test_lines_of_neighbours_go():
    page = "<div>Home</div><div>News</div><p>Story {}</p><p>Same twice</p><div>Imprint</div>"
    assert _text(page.format(1), page.format(2).replace("Same twice", "Other")) == "Story 1\nSame twice"
    assert _text(page.format(1), page.format(1)).count("\n") == 4


def test_near_copies_keep_their_story(monkeypatch):
    monkeypatch.setattr(pages, "WAITING_BYTES", 500)
    page = "<div>Home</div><div>News</div><p>{}</p><p>{}</p><div>Imprint</div>"
    stories = ["The first story is about a ship", *["The second one tells of the sea"] * 20, "And the third is about a harbour"]
    shown = [("a", story, f"{i} May") for i, story in enumerate(stories)]
    shown += [("b", "Only one story on this host", f"{i} June") for i in range(2)]
    read = [(i, host, pages.visible_lines(page.format(story, day))) for i, (host, story, day) in enumerate(shown)]
    texts = dict(pages.main_texts(read))
    assert texts == {i: f"{story}\n{day}" if host == "a" else f"Home\nNews\n{story}\n{day}\nImprint" for i, (host, story, day) in enumerate(shown)}


def test_table(spark):
    page = "<div>Home</div><p>Story {}</p><div>Imprint</div>"
    rows = [(i, f"http://{'Www' if i % 2 else 'www'}.shop.example/a/{i}?q={i}", page.format(i), "extra") for i in range(50)]
    rows += [(50, None, page.format(50), ""), (51, "http://alone.example", None, ""), (None, "nothing like it", "", ""), (3, rows[3][1], rows[3][2], "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(4)
    got = pages.extract_text(table).collect()
    assert len(got) == len(rows)
    text = {r.page_id: r.text for r in got}
    assert all(text[i] == f"Story {i}" for i in range(50) if i != 3)
    assert (text[51], text[None]) == ("", "")
    assert pages.extract_text(table.limit(0)).count() == 0


def test_neighbours_in_other_partitions(spark):
    page = "<div>Home</div><p>Story {}</p><div>Imprint</div>"
    rows = [(i, f"http://host{i // 2}.example/{i}", page.format(i)) for i in range(60)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = pages.extract_text(table).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.page_id, r.text) for r in got) == [(i, f"Story {i}") for i in range(60)]


#: Made-up parts of a page: the markup around a text, and whether the text belongs to the article.
PARTS = [
    ("<p>{}</p>", True),
    ("<h2 id='comment-on-style'>{}</h2>", True),
    ("<div class='body with-sidebar no-comments'>{}</div>", True),
    ("<section class='comments'>{}</section>", False),
    ("<ol class='comment-list'><li>{}</li></ol>", False),
    ("<div id='user-comments'><p>{}</p></div>", False),
    ("<div class='post-comments'>{}</div>", False),
    ("<div class='ad-slot'>{}</div>", False),
    ("<form><p>{}</p><input name='q'></form>", False),
    ("<nav>{}</nav>", False),
]


def test_pages_built_from_known_parts():
    rng = random.Random(1)
    for _ in range(300):
        chosen = [rng.choice(PARTS) for _ in range(rng.randrange(1, 9))]
        texts = [" ".join(rng.choices("some plain words of a made up page".split(), k=rng.randrange(1, 60))) for _ in chosen]
        body = "".join(markup.format(t) for (markup, _), t in zip(chosen, texts, strict=True))
        page = f"<header>Site</header><article><p>Story</p>{body}</article>"
        page += "<article class='comment'><p>Well said</p></article><div class='site-footer'>Imprint</div>"
        expected = ["Story", *(t for (_, kept), t in zip(chosen, texts, strict=True) if kept)]
        assert pages.main_text(pages.visible_lines(page), []) == "\n".join(expected)
