"""Main text of differently built pages, with results written by hand."""

import pytest

from hawkerlens.llm import html_text

P = ["The harbour market opens before dawn, when the first boats unload and the cooks argue over the best fish of the night.",
     "By seven the queue for noodles reaches the bridge, and the woman who runs the stall knows most of the people in it by name.",
     "Her mother sold the same soup from a cart, long before the road was paved and long before anybody thought of taking pictures of it.",
     "When the rain comes the awnings go up, the talk gets louder, and nobody leaves until the last pot has been scraped clean."]
JAPANESE = ["港の市場は夜明け前に開き、最初の船が荷を下ろすと料理人たちは魚を選び始める。", "七時になると麺の屋台の列は橋まで届き、店主は並ぶ人の名前をほとんど知っている。"]
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in P)
MENU = '<nav><a href="/">Home</a> <a href="/news">News</a></nav>'

PAGES = {
    "form around the page": (f'<body><form action="/x">{MENU}<div>{PARAGRAPHS}</div></form></body>', P),
    "form around an article": (f'<body><form>{MENU}<article>{PARAGRAPHS}</article></form></body>', P),
    "form beside the text": (f"<body><div>{PARAGRAPHS}</div><form><p>Write to us and tell us what you think of this page today.</p></form></body>", P),
    "custom element named like a drawing": (f"<body><svg-icon></svg-icon><div>{PARAGRAPHS}</div></body>", P),
    "custom element named like a list": (f"<body><select-menu></select-menu><article>{PARAGRAPHS}</article></body>", P),
    "drawing": (f"<body><svg><text>label</text></svg><div>{PARAGRAPHS}</div></body>", P),
    "anchor never closed": (f"<body><a name=top><div>{PARAGRAPHS}</div></body>", P),
    "link never closed": (f'<body><p><a href="/">Home</p><div>{PARAGRAPHS}</div></body>', P),
    "text without spaces": ("<body>" + MENU + "".join(f"<p>{p}</p>" for p in JAPANESE) + "</body>", JAPANESE),
    "adverts and other posts inside the article": (
        f'<body><article><p>{P[0]}</p><p><a href="/deal">Buy one pan and get another one free today</a></p><p>{P[1]}</p>'
        f'<p>{P[2]}</p><p>{P[3]}</p><div><a href="/1">Older post</a> | <a href="/3">Next post</a></div></article></body>', P),
    "links within sentences": (
        f'<body><article>{MENU}<h1>At dawn</h1><p>See <a href="/m">the market of the harbour</a> for more.</p>{PARAGRAPHS}</article></body>',
        ["At dawn", "See the market of the harbour for more.", *P]),
    "short page": ("<body><p>Contact us.</p><p>Call 555 1234.</p></body>", ["Contact us.", "Call 555 1234."]),
}


@pytest.mark.parametrize("kind", PAGES)
def test_page_kind(kind):
    page, expected = PAGES[kind]
    assert html_text.main_text(page, html_text.train_tree()).split("\n\n") == expected
