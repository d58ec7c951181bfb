"""Made-up pages that leave out end tags."""

from __future__ import annotations

from fleetlake.llm import page_text


def test_a_start_tag_ends_the_element_before_it():
    cases = {"<div><p class='ad'>Buy<p>One<div>Two</div></div>": ["One", "Two"],
             "<ul><li class='share'>Send<li>One<ul><li class='ad'>Buy</ul>Two</ul>": ["One", "Two"],
             "<dl><dt class='ad'>Buy<dd>One</dl>": ["One"],
             "<table><tr class='ad'><td>Buy<tr><td class='ad'>Buy<td>One</table>": ["One"],
             "<div class='ad'><p>Buy<p>Buy</div><p>One": ["One"]}
    for html, texts in cases.items():
        assert [text for text, _ in page_text.blocks(html)] == texts
