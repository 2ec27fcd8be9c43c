"""Tests for parsing schema.org scripts as JSON. The malformed scripts are deliberately corrupted."""

import json
from random import Random

from pagetide.functions.json_members import get_member_strings, parse_json_object
from pagetide.operators.pages import metadata_misreadings
from tests.support import evaluate, collect_sorted_rows, snapshot, table

# Maps each script suffix to its expected status, program, keywords, page type and whether text-based extraction differs.
SCRIPTS = {
    '"articleSection":"Water","keywords":["Report","x"]}': (
        "parsed",
        "Water",
        "Report|x",
        "Report",
        False,
    ),
    '\n "articleSection": "Water",\n "keywords": [\n "Report"\n ]\n}\n': (
        "parsed",
        "Water",
        "Report",
        "Report",
        True,
    ),
    '"articleSection":[1,"",null," A","B"],"keywords":["a",["b"],"a"]}': (
        "parsed",
        " A",
        "a|a",
        "",
        True,
    ),
    '"articleSection":"Q\\u0026\\"A","keywords":"reporter"}': (
        "parsed",
        'Q&"A',
        "reporter",
        "Report",
        True,
    ),
    '"@type":["Thing","NewsArticle"],"keywords":[""]}': (
        "parsed",
        None,
        None,
        "Article",
        True,
    ),
    '"about":{"articleSection":"Deep","keywords":["Report"]},"Keywords":"Report"}': (
        "parsed",
        None,
        None,
        "",
        True,
    ),
    '"keywords":5,"@type":{"a":"Thing"}}': ("parsed", None, None, "", False),
    '"keywords":["Report"],}': ("broken", None, None, "", False),
    '"keywords":["Report"]} {}': ("broken", None, None, "", False),
    '"keywords":["Report"],"a":[{"b":1,"\\u0062":2}]}': (
        "broken",
        None,
        None,
        "",
        False,
    ),
}


def parse_strings_strictly(text):
    def reject(_):
        raise ValueError

    def require_unique_keys(members):
        return dict(members) if len(dict(members)) == len(members) else reject(members)

    try:
        parsed = json.loads(
            text, object_pairs_hook=require_unique_keys, parse_constant=reject
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    values = parsed["k"] if isinstance(parsed.get("k"), list) else [parsed.get("k")]
    return [value for value in values if isinstance(value, str) and value]


def test_metadata_parsing_handles_valid_malformed_and_missing_scripts(spark, site):
    pages = [
        f'<script>schema.org</script><script>{{"@context":"schema.org",{suffix}</script>'
        for suffix in SCRIPTS
    ]
    snapshots = [
        snapshot(f"{i:02d}", html)
        for i, html in enumerate([*pages, "<p>No script", None])
    ]
    metadata_df = metadata_misreadings(table(spark, "page_snapshots", snapshots), site)
    actual = collect_sorted_rows(
        metadata_df, "page_url", "status", "program", "keywords", "page_type", "differs"
    )
    assert [row[1:] for row in actual] == [
        *SCRIPTS.values(),
        ("none", None, None, "", False),
    ]


def test_fuzzed_json_results_match_strict_parser(spark):
    rng = Random(1)
    valid_json = '{"k": ["é", "", 1.5e3, "a\\n", true], "j": {"k": "x", "i": null}} '
    texts = {
        "",
        "[]",
        '"k"',
        "{}]",
        '{},"x"',
        "{}[",
        '{"k":NaN}',
        "{'k':1}",
        '{"k":01}',
        "\ufeff{}",
        "\x0c{}",
    }
    for _ in range(3_000):
        start = rng.randrange(len(valid_json) + 1)
        texts.add(
            valid_json[:start]
            + rng.choice(["", *'{}[]",:\\k1 \n'])
            + valid_json[start + rng.randrange(3) :]
        )

    def build_parse_columns(text):
        return parse_json_object(text).isNotNull(), get_member_strings(
            parse_json_object(text), "k"
        )

    is_valid, members = (
        evaluate(spark, lambda text: build_parse_columns(text)[i], texts)
        for i in (0, 1)
    )
    assert {text: members[text] if is_valid[text] else None for text in texts} == {
        text: parse_strings_strictly(text) for text in texts
    }


def test_deeply_nested_json_returns_null(spark):
    nested_json = '{"k":' * 100_000 + "1" + "}" * 100_000
    assert evaluate(
        spark, lambda text: parse_json_object(text).isNull(), [nested_json, None]
    ) == {nested_json: True, None: True}
