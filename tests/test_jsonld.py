import re

from compare import duck

from tagtrail.operators.jsonld import json_error, jsonld_errors, jsonld_page_audit
from tagtrail.plans import jobs


def test_strict_json_rules():
    assert json_error('{"a":1,"a":2}') is None
    assert json_error("[1, 2]") is None
    assert json_error('{"a":1,}') is not None
    assert json_error('{"a":NaN}') is not None
    assert json_error("{'a':1}") is not None
    assert json_error('{"a":1} trailing') is not None
    assert json_error('{"a":Infinity}') is not None


def _page(html):
    return f"<html><head>{html}</head><body></body></html>"


def test_block_cases(spark):
    pages = spark.createDataFrame(
        [
            (1, "u1", _page('<script type="application/ld+json">{"a":1,"a":2}</script>')),
            (2, "u2", _page("<script type='application/ld+json' id=x>{\"a\":1,}</script>")),
            (3, "u3", _page('<script data-x="1" type="application/ld+json">\n {"a":NaN} \n</script>')),
            (4, "u4", _page('<script type="application/ld+json">   \n </script>')),
            (5, "u5", _page('<script type="text/javascript">{"a":1,}</script>')),
            (6, "u6", _page("")),
            (7, "u7", _page('<script type="application/ld+json">{"ok":1}</script>'
                            '<script type="application/ld+json">{"b":2} x</script>')),
        ],
        "page_id long, url string, html string",
    )
    errs = {(r.page_id, r.block_index) for r in jsonld_errors(pages).collect()}
    assert errs == {(2, 0), (3, 0), (7, 1)}
    audit = {r.page_id: (r.blocks, r.blank_blocks, r.invalid_blocks, r.healthy)
             for r in jsonld_page_audit(pages).collect()}
    assert audit[1] == (1, 0, 0, True)
    assert audit[4] == (1, 1, 0, True)
    assert audit[5] == (0, 0, 0, True)
    assert audit[6] == (0, 0, 0, True)
    assert audit[7] == (2, 0, 1, False)


def _brute_force(html: str):
    """Scan the page text directly, block by block, with the standard parser."""
    import json

    found = []
    pos = 0
    lower = html
    while True:
        m = re.search(r"<script\b", lower[pos:], re.I)
        if not m:
            break
        start = pos + m.start()
        end_tag = html.index(">", start)
        tag = html[start:end_tag + 1]
        close = re.search(r"</script\s*>", html[end_tag + 1:], re.I)
        body = html[end_tag + 1:end_tag + 1 + close.start()]
        pos = end_tag + 1 + close.end()
        if re.search(r"""\stype\s*=\s*(["'])application/ld\+json\1""", tag, re.I):
            text = body.strip()
            if not text:
                found.append(("blank", None))
                continue
            try:
                json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
                found.append(("ok", None))
            except ValueError:
                found.append(("bad", None))
    return found


def test_stored_pages_against_brute_force(spark, medium):
    pages = duck(medium, "SELECT page_id, html FROM stored_pages")
    expected_errors = set()
    expected_blocks = {}
    for pid, html in pages.itertuples(index=False):
        blocks = _brute_force(html)
        expected_blocks[pid] = len(blocks)
        expected_errors |= {(pid, i) for i, (k, _) in enumerate(blocks) if k == "bad"}
    got = {(r.page_id, r.block_index) for r in jobs.jsonld_errors(spark, medium).collect()}
    assert got == expected_errors
    audit = {r.page_id: r.blocks for r in jobs.jsonld_page_audit(spark, medium).collect()}
    assert audit == expected_blocks
