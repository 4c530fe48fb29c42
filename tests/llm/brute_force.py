"""Brute-force reference implementations of the corpus operators."""

from collections.abc import Iterable
from functools import cache

from tokenizers import Tokenizer

from cabmeter.llm.queries import EOS_TOKEN_ID
from cabmeter.llm.support.tokens import Vocabulary


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer directly with `tokenizers`, configured to treat special tokens as ordinary text."""
    tokenizer = Tokenizer.from_file(Vocabulary.named(name, EOS_TOKEN_ID).path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(name: str, text: str | None) -> list[int]:
    """Return a document's token IDs followed by the EOS token ID."""
    return [
        *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
