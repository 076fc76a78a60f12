"""Language model: the broadcast and shuffle-join scoring paths agree."""

from pyspark.sql import functions as F

from chartlake.operators import lyrics as ly
from chartlake.operators.language import fit_language_model
from chartlake.sources.tables import Tables


def test_broadcast_and_shuffle_scoring_agree(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    pages = ly.page_lyrics(t.lyric_pages).where(F.col("lyrics") != "")
    small = fit_language_model(t.documents, "text", "lang")
    large = fit_language_model(t.documents, "text", "lang", max_broadcast_rows=10)
    assert small.broadcast_grams and not large.broadcast_grams
    a = {r["url"]: (r["lang"], round(r["log_prob"], 6)) for r in small.score(pages, "url", "lyrics").collect()}
    b = {r["url"]: (r["lang"], round(r["log_prob"], 6)) for r in large.score(pages, "url", "lyrics").collect()}
    assert a == b and len(a) > 0
