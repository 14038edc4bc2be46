"""Tests for the corpus operators' command-line interface."""

from crowdlens.llm import queries
from crowdlens.llm.__main__ import build_parser


def test_subcommand_resolves_to_query():
    args = build_parser().parse_args("licence-scan --data in --result out".split())
    assert (args.query, args.data, args.result) == (queries.licence_scan, "in", "out")
    assert "repeat-removal" in build_parser().format_help()
