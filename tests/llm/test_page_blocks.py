"""Pages are cut and labelled alike however long or deeply nested they are."""

import time

import numpy as np

from fxloom.llm.block_labeller import BlockLabeller
from fxloom.llm.html_blocks import blocks


def test_labels_do_not_depend_on_what_is_read_together():
    pages = [blocks("".join(f"<p>{'word ' * (i % 7 + 1)}.</p><nav><a>link {i}</a></nav>" for i in range(n))) for n in (3, 0, 40, 1, 300)]
    labeller = BlockLabeller()
    for together, alone in zip(labeller.label(pages), labeller.label(pages, blocks_per_step=1)):
        assert np.array_equal(together, alone)
    assert [len(labels) for labels in labeller.label(pages)] == [len(page) for page in pages]


def test_a_block_knows_what_stands_around_it():
    found = blocks('<div class="side bar"><p>one <a>two</a></p><script>no</script></div><li>three<ul><li>four')
    assert [(b.text, b.path, b.link_letters) for b in found] == [
        ("one two", {"div", ".side", ".bar", "p"}, 3), ("three", {"li"}, 0), ("four", {"li", "ul"}, 0)]


def test_deep_nesting_takes_no_longer_than_flat_text():
    started = time.perf_counter()
    assert len(blocks('<div class="x">text' * 20_000)) == 20_000
    assert time.perf_counter() - started < 10
