"""Labelled web pages to train the article extractor on.

The pages are made up: common page furniture in varying order around and inside an article, under the names that sites
give to such elements. ``data-main`` says whether an element's text belongs to the article.
"""

from __future__ import annotations

import random

ARTICLES = """<article>|<main>|<main><article>|<article class="post">|<div class="content">|<div id="main-content">
<div class="post-body">|<div class="entry-content">|<section class="story">|<div class="article-text">|<div role="main">
<div itemprop="articleBody">|<div id="content"><div class="text">|<section><article>|<div class="page"><article>|<div>
<div class="wrapper"><main>|<div id="article">|<div class="story-body">|<div class="container"><div class="body">
<div class="post">|<div class="blog"><div class="post">|<div class="article">|<div class="news">|<div class="entry">|<div>
<div class="main">|<div id="body">|<div class="column"><div class="copy">|<section>|<section class="chapter">|<div>"""
FURNITURE = """<nav>|<header>|<footer>|<aside>|<form>|<div class="ad">|<div class="ads">|<div class="advert">|<menu>
<div class="advertisement">|<div class="banner">|<div class="promo">|<div class="sponsored">|<div class="cookie-notice">
<div class="cookie-consent">|<div class="notice">|<div class="alert">|<div class="newsletter">|<div class="subscribe">
<div class="sidebar">|<div id="sidebar">|<div class="widget">|<div class="menu">|<div class="navbar">|<div id="nav">
<div class="breadcrumbs">|<div class="share">|<div class="social">|<div class="related">|<div class="recommended">
<section class="comments">|<div id="comments">|<div class="comment">|<div class="reply">|<ol class="comment-list">
<div class="login">|<div class="search">|<div class="footer">|<div id="footer">|<div class="copyright">|<div class="top">
<div class="pagination">|<div class="tags">|<div class="popup">|<div class="modal">|<div class="header">|<dialog>
<div id="header">|<div class="site-header">|<div class="site-footer">|<div role="navigation">|<div role="banner">
<div role="contentinfo">|<div role="complementary">|<section class="discussion">|<div class="gdpr">|<div class="legal">
<div class="privacy">|<div class="disclaimer">|<div class="sponsor">|<div class="outbrain">|<div class="toolbar">
<div class="author-bio">|<div class="responses">|<div class="feedback">|<div class="signup">|<div class="rail">"""
PARAGRAPHS = ("p", "p", "p", "p", "h2", "h1", "blockquote", "li", "pre", "td")


def _options(text: str) -> list[str]:
    return text.replace("\n", "|").split("|")


def _sentence(rng: random.Random, longest: int) -> str:
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(1, 9))) for _ in range(rng.randint(1, longest))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!", ":", " |"])


def _text(rng: random.Random) -> str:
    """Article and furniture texts have the same lengths, so that lengths say little."""
    return " ".join(_sentence(rng, rng.choice([2, 8, 25])) for _ in range(rng.choice([1, 1, 2, 6])))


def _element(opening: str, inner: str, main: int) -> str:
    tags = [t.split()[0].strip("<>") for t in opening.split("><")]
    return opening[:-1] + f' data-main="{main}">' + inner + "".join(f"</{t}>" for t in reversed(tags))


def _control(rng: random.Random) -> str:
    control = rng.choice(["button", "select", "textarea"])
    return _element(f"<{control}>", _text(rng), 0)


def _furniture(rng: random.Random, opening: str) -> str:
    parts = []
    for _ in range(rng.randint(1, 4)):
        text = _text(rng)
        parts.append(rng.choice([f"<p>{text}</p>", f'<ul><li><a href="#">{text}</a></li></ul>', f"<div>{text}</div>", text]))
        if rng.random() < 0.2:
            parts.append(_control(rng))
    return _element(opening, "".join(parts), 0)


def labelled_pages(seed: int = 11) -> list[str]:
    """One page for each pair of an article element and a slice of the furniture, in an order fixed by ``seed``."""
    rng = random.Random(seed)
    articles, furniture = _options(ARTICLES), _options(FURNITURE)
    pages = []
    for article in articles * 8:
        outside = [_furniture(rng, f) for f in rng.sample(furniture, rng.choice([0, 2, 3, 5, 7]))]
        inside = [_furniture(rng, f) for f in rng.sample(furniture, rng.randint(0, 2))]
        for _ in range(rng.randint(1, 12)):
            tag = rng.choice(PARAGRAPHS)
            text = _text(rng) + (_control(rng) if rng.random() < 0.1 else "")
            inside.insert(rng.randint(0, len(inside)), f"<{tag}>{text}</{tag}>")
        cut = rng.randint(0, len(outside))
        body = "".join(outside[:cut]) + _element(article, "".join(inside), 1) + "".join(outside[cut:])
        pages.append(f"<html><body>{body}</body></html>")
    return pages
