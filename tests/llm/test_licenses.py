"""Test patience alignment and the detection of license notices embedded in synthetic texts."""

from __future__ import annotations

import itertools
import random
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_words,
    numbered,
    random_text,
)
from tickloom.llm import licenses
from tickloom.llm.license_templates import TEMPLATES, Template
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.patience import align, longest_increasing

WORDS = st.lists(st.sampled_from("abcdefgh"), max_size=25)
LICENSE_STATEMENTS = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
    "ALL RIGHTS\nRESERVED.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Distributed under the MIT license": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the Fishing License.": None,
    "License MIT the under released": None,
    f"All {random_text(1, 9)} rights {random_text(2, 9)} reserved": None,
}


@given(st.permutations(range(8)))
@settings(deadline=None, database=None)
def test_finds_longest_increasing_subsequence(values):
    subsequence = [value for _, value in longest_increasing(list(enumerate(values)))]
    assert (
        subsequence
        == sorted(subsequence)
        == [value for value in values if value in subsequence]
    )
    longer_subsequences = itertools.combinations(values, len(subsequence) + 1)
    assert not any(
        list(candidate) == sorted(candidate) for candidate in longer_subsequences
    )


@given(WORDS, WORDS)
@settings(deadline=None, database=None)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(pairs))


def test_words_unique_within_a_gap_become_anchors():
    pairs = align("x the y ONE z the w".split(), "the ONE the".split())
    assert pairs == [(1, 0), (3, 1), (5, 2)]


def test_distinguishes_similar_licenses_without_false_positives(spark):
    rows = numbered(
        [
            f"{random_text(3, 40)} the\n{line}\nthe {random_text(4, 9)}"
            for line in LICENSE_STATEMENTS
        ]
    )
    result = scan_licenses(documents(spark, rows))
    assert collect_by_id(result, "license") == dict(
        numbered(list(LICENSE_STATEMENTS.values()))
    )
    assert "Exchange" not in get_physical_plan(result)


def test_every_template_fully_matches_inside_block_comment(spark):
    comments = [
        "/* " + template.text.replace("\n", "\n * ") + " */" for template in TEMPLATES
    ]
    result = scan_licenses(documents(spark, numbered(comments))).drop("notices")
    assert_same_rows(
        result,
        [(doc_id, template.license, 1.0) for doc_id, template in numbered(TEMPLATES)],
    )


@pytest.mark.parametrize(
    "license, ending",
    [
        ("MIT", "OTHER DEALINGS IN THE SOFTWARE"),
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("Apache-2.0", "limitations under the License"),
        ("GPL-2.0", "02110-1301 USA"),
        ("LGPL-2.1", "02110-1301 USA"),
    ],
)
def test_full_license_text_matches_as_one_complete_notice(license, ending):
    license_text = max(
        (template.text for template in TEMPLATES if template.license == license),
        key=len,
    )
    text = " ".join([random_text(1, 30), *license_text.split(), random_text(2, 30)])
    matchers = [
        licenses._Matcher(template, licenses.MIN_COVERAGE) for template in TEMPLATES
    ]
    expected = (
        license,
        1.0,
        len(random_text(1, 30)) + 1,
        text.index(ending) + len(ending),
    )
    assert licenses._find_notices(text, matchers) == [expected]


def test_locates_all_notices_in_long_text(spark):
    mit = "Released under the MIT License"
    apache = "under the Apache License, Version 2.0"
    text = f"İ\N{GRINNING FACE} {mit}. {mit}. {LONG_TEXT} {apache}"
    (notices,) = collect_by_id(
        scan_licenses(documents(spark, [(1, text)])), "notices"
    ).values()
    assert [text[notice["start"] : notice["end"]] for notice in notices] == [
        apache,
        mit,
        mit,
    ]
    assert [notice["coverage"] for notice in notices] == [7 / 8, 1, 1]


@pytest.mark.parametrize("least, expected", [(0.8, ("own", 0.8)), (0.81, (None, 0.0))])
def test_coverage_is_fraction_of_template_words_aligned(spark, least, expected):
    docs = documents(spark, [(1, "a b NAME OF OWNER c d f g other i j")])
    result = scan_licenses(docs, [Template("own", "a b c d e f g h i j")], least)
    assert collect_rows(result.select("license", "coverage")) == [expected]


@pytest.mark.parametrize("seed", range(30))
def test_skipping_windows_preserves_coverage(seed):
    rng = random.Random(seed)
    vocabulary = random_text(seed, 40).split()
    template = rng.choices(vocabulary, k=50)
    notice = replace_words(" ".join(template), *rng.sample(range(50), seed % 6)).split()
    words = [*rng.choices(vocabulary, k=40), *notice, *rng.choices(vocabulary, k=40)]
    window_size = int(licenses.STRETCH * len(template))
    max_aligned_words = max(
        len(align(words[start : start + window_size], template))
        for start in range(len(words))
    )
    matcher = licenses._Matcher(
        Template("own", " ".join(template)), licenses.MIN_COVERAGE
    )
    assert min(matcher.matches(words)).coverage == max_aligned_words / len(template)


def test_nearby_notices_need_few_alignment_calls(monkeypatch):
    monkeypatch.setattr(licenses, "align", align_spy := Mock(wraps=align))
    template = Template("own", random_text(7, 400))
    text = (
        f"{random_text(8, 500)} {template.text} {random_text(9, 300)} {template.text}"
    )
    notices = licenses._find_notices(
        text, [licenses._Matcher(template, licenses.MIN_COVERAGE)]
    )
    assert [text[start:end] for _, _, start, end in notices] == [template.text] * 2
    assert align_spy.call_count <= 4


def test_edge_case_rows_have_no_license(spark):
    expected = [(row[0], None, 0.0, []) for row in EDGE_CASE_ROWS]
    assert_same_rows(scan_licenses(documents(spark, EDGE_CASE_ROWS)), expected)
    assert_same_rows(scan_licenses(documents(spark, EDGE_CASE_ROWS), []), expected)
    assert scan_licenses(documents(spark, [])).isEmpty()
    untyped_df = spark.sql("SELECT NULL AS doc_id, int(NULL) AS text")
    assert collect_rows(scan_licenses(untyped_df)) == [(None, None, 0.0, [])]
