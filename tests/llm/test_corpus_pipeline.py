"""Languages of web pages, and the corpus stages in sequence."""

import corpus_pipeline
from txnrisk.llm import language

ENGLISH = "The weather was fine and they walked along the river until the evening came and it was dark."
GERMAN = "Das Wetter war schön und sie gingen am Fluss entlang, bis der Abend kam und es dunkel wurde."


def page(text, lang=""):
    return f"<html{lang}><head><style>the and was</style></head><body><p>{text}</p><script>let und = das;</script></body></html>"


def test_languages_of_pages(spark):
    rows = [(i, f"https://www.site{i % 3}.com/{i}", page(f"{ENGLISH} {i}", ' lang="en"')) for i in range(15)]
    rows += [(i, f"https://seite{i % 3}.de/{i}", page(f"{GERMAN} {i}", " lang='de-DE'")) for i in range(15, 30)]
    rows += [
        (30, "https://www.site0.com/de", page(GERMAN)),  # the text outweighs its address
        (31, None, page(ENGLISH)),
        (32, "https://seite1.de/x", f"<!-- never closed? --><p>{GERMAN}</p><script>the and was"),
        (33, "https://seite1.de/leer", None),
        (34, "https://seite1.de/leer", page("")),
        (30, "https://www.site0.com/de", page(GERMAN)),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = language.page_languages(pages).collect()
    assert len(found) == len(rows)
    languages = {r.page_id: r.language for r in found if r.accepted}
    english = [*range(15), 31]
    assert languages == {i: "en" if i in english else "de" for i in range(33)}
    assert language.page_languages(pages.where("false")).count() == 0
