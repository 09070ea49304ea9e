import pytest

from spokelake.llm.html_text import extract_main_text
from tests.llm.corpus import PAGES_SCHEMA, collect_by_id, table

SENTENCE = (
    "It was the best of the rides that we had in the hills, and it went on for a day."
)
LONG = " ".join([SENTENCE] * 3)
MEDIUM = (
    "The docks at the quay are full in the morning and they are empty by the night."
)
KEYWORDS = (
    "bikes, docks, helmets, locks, pumps, bells, lights, saddles, pedals, chains, tyres"
)
MENU = '<div><a href="/a">Home</a> | <a href="/b">Prices</a></div>'

CASES = {
    "nothing": (None, []),
    "empty": ("", []),
    "short between good blocks": (
        f"<p>{LONG}<p>Indeed.<p>{LONG}",
        [LONG, "Indeed.", LONG],
    ),
    "short between bad blocks": (f"{MENU}<p>Log in</p>{MENU}<p>{LONG}", [LONG]),
    "short in another box": (
        f"{MENU}<div>Today</div><p>{LONG}</p><div>Print</div>",
        [LONG],
    ),
    "short in the same box": (
        f"{MENU}<div><p>So<p>{LONG}<p>End</div>Print",
        ["So", LONG, "End"],
    ),
    "heading before good": (f"{MENU}<h2>Rides</h2><p>{LONG}", ["Rides", LONG]),
    "near-good beside good": (
        f"<p>{LONG}<p>So:<p>{MEDIUM}</p>{MENU}",
        [LONG, "So:", MEDIUM],
    ),
    "near-good among bad": (f"<p>{LONG}</p>{MENU}<p>{MEDIUM}</p>{MENU}", [LONG]),
    "near-good as the best": (f"{MENU}<p>{MEDIUM}</p>{MENU}", [MEDIUM]),
    "no stop words": (f"<p>{LONG}<p>{KEYWORDS}<p>{LONG}", [LONG, LONG]),
    "furniture of prose": (
        f"<header>{LONG}</header><div class='cookie-notice'><p>{LONG}</div><p>{MEDIUM}</p>"
        f"<aside>{LONG}</aside><form>{LONG}</form><div ID=comments><article>{LONG}</article></div>",
        [MEDIUM],
    ),
    "marked article": (
        f"<body class='has-sidebar'><p>{LONG}</p>"
        "<article><header><h1><a href=/>Rides</a></h1></header>"
        f"<p>{KEYWORDS}</p><div class=ad>{LONG}</div><p>Yes.</p>{MENU}"
        "<footer>Us</footer></article>",
        ["Rides", KEYWORDS, "Yes."],
    ),
    "inline markup and references": (
        "<main>Caf&eacute;\n <b>a</b>u&nbsp;&#x6C;ait &lt;p&gt; 1 < 2<span class=ad> Buy</span>",
        ["Café au lait <p> 1 < 2"],
    ),
    "line breaks": (
        "<article>one<br>two<br> <BR/>three</article>",
        ["one two", "three"],
    ),
    "unseen parts": (
        '<title>T</title><article>a<script>x="</p>"</script><style>p{}</style><!-- <p>c -->'
        "<svg/>b<svg><text>d</text></svg><i hidden>e</i><img alt='>'></article>",
        ["ab"],
    ),
    "unclosed": (
        "<nav><ul><li><a href=/>x</nav><article><p><b>a<p>b</i><a href='",
        ["a", "b"],
    ),
    "unclosed advert": ("<article><p class=ad><b>Buy<p>a</article>", ["a"]),
    "deep and broken": (
        "<article>"
        + "<div>" * 50_000
        + "</b>" * 50_000
        + f"a&#{'9' * 5000};"
        + "<a " * 50_000,
        ["a\ufffd"],
    ),
    "very long": (f"<p>{LONG}" * 20_000, [LONG] * 20_000),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = table(
        spark, [(0, name, html) for name, (html, _) in CASES.items()], PAGES_SCHEMA
    )
    return collect_by_id(
        extract_main_text(pages_df), "text", "n_chars", "n_blocks_kept", key="url"
    )


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_content_blocks(extracted, name):
    expected_blocks = CASES[name][1]
    expected_text = "\n\n".join(expected_blocks)
    assert extracted[name] == (expected_text, len(expected_text), len(expected_blocks))
