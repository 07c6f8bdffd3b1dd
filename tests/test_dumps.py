"""Dump readers keep quotes, sentinels and empty values exactly."""

from __future__ import annotations

import gzip
import os

from cinelake.sources import read_catalogue_dump, read_site_csv


def test_tsv_keeps_unclosed_quote_and_sentinel(spark, scratch):
    path = os.path.join(scratch, "title.basics.tsv.gz")
    with gzip.open(path, "wt", encoding="utf-8") as f:
        # Made-up titles for the test: an unclosed leading quote and an empty field.
        f.write('tconst\tprimaryTitle\tstartYear\tgenres\n')
        f.write('tt0000007\t"Unclosed title\t\\N\tDrama\n')
        f.write('tt0000008\tPlain\t2001\t\n')
    rows = [tuple(r) for r in read_catalogue_dump(spark, path).orderBy("tconst").collect()]
    assert rows == [("tt0000007", '"Unclosed title', "\\N", "Drama"), ("tt0000008", "Plain", "2001", "")]


def test_csv_doubled_quotes_and_nulls(spark, scratch):
    path = os.path.join(scratch, "tags.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up tags for the test.
        f.write('movieId,tag,timestamp\n')
        f.write('1,"say ""hi"", ok",10\n')
        f.write('2,,20\n')
        f.write('3,"",30\n')
        f.write('4," spaced ",40\n')
    rows = [tuple(r) for r in read_site_csv(spark, path).orderBy("movieId").collect()]
    assert rows == [("1", 'say "hi", ok', "10"), ("2", None, "20"), ("3", "", "30"), ("4", " spaced ", "40")]
