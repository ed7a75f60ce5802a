"""Extract article text from web pages by inferring each host's template.

The method follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
Tokens that occur equally often in every page of a host form an *equivalence class*. A large and
frequent class is *valid* if its tokens always appear in the same order and each of its occurrences
lies within one gap of the enclosing class. The nested valid classes form the template, and its
variable regions are its *slots*. The article is the slot that contains the host's prose (text
outside links).

A host's pages are never collected into a single task. Occurrence vectors are compared by sums of
hashes, which are aggregated before the shuffle, and a template is no larger than a few of its
host's average pages.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import select_with_id, to_utf8_bytes
from tillbook.llm.html_outline import ROOT_KEY, TokenKind, Token, parse_outline
from tillbook.llm.tasks import map_rows, saved
from tillbook.operators.frames import salted_lookup

MIN_PAGES = 3
# Fraction of a host's pages that must contain a class, and of those, that must agree on its order.
MIN_SUPPORT = 0.75
MIN_AGREEMENT = 0.9
# Below this ratio of varying to constant prose, a host is treated as serving copies of one page.
MIN_VARIETY = 0.2
# Weight applied to prose inside an element marked up as the article or main content.
ARTICLE_PRIOR = 4
# A slot with at least this share of its host's prose is the article on every page that has it.
MAIN_SLOT_SHARE = 0.4
# Outside an article element, text with a lower share of non-link characters counts as navigation.
MIN_PROSE_SHARE = 0.2

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_OUTLINES_SCHEMA = (
    "page_id long, host string, keys array<long>, kinds array<byte>, prose array<int>, "
    "counts map<long, int>"
)
_PLACEMENTS_SCHEMA = (
    "host string, key long, class_id long, role long, rank int, slot long, in_order boolean, "
    "held long, varying long, constant long, page_prose long"
)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each row.

    Text blocks are joined with a single space in document order. By default, ``templates`` are
    inferred from ``pages``. If a page's host has no template or its url is null, extraction relies
    on the page's own markup.

    Null or empty html produces empty text, and pages are parsed in full regardless of length or
    depth. Duplicate rows are preserved. Rows with a null id and extra columns are ignored, and
    empty input returns no rows.
    """
    templates = saved(infer_templates(pages)) if templates is None else templates
    templates_by_host = templates.groupBy("host").agg(
        F.expr(
            "collect_list(key) FILTER (WHERE NOT is_slot AND NOT is_text) AS closed"
        ),
        F.expr(
            "collect_list(struct(key, prose_share)) FILTER (WHERE prose_share > 0) AS slots"
        ),
    )

    def compress_html(
        page_id: int, url: str, host: str, html: bytes
    ) -> Iterator[tuple]:
        yield page_id, url, host, zstandard.compress(html, 1)

    def extract_article(host, page_id, url, html, closed, slots) -> Iterator[tuple]:
        tokens = parse_outline(zstandard.decompress(html).decode(errors="replace"))
        slot_shares = {slot["key"]: slot["prose_share"] for slot in slots or ()}
        yield page_id, url, (
            text := extract_page_text(tokens, set(closed or ()), slot_shares)
        ), len(text)

    pages_with_host = _select_pages_with_host(pages)
    compressed = map_rows(
        pages_with_host,
        compress_html,
        "page_id long, url string, host string, html binary",
    )
    joined = salted_lookup(
        compressed, templates_by_host, ["host"], "page_id", keys_from=pages_with_host
    )
    return map_rows(
        joined, extract_article, "page_id long, url string, text string, n_chars long"
    )


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer each host's template, returning one row per ``host`` and token ``key``.

    ``class_id`` is the token's equivalence class and ``rank`` its position in that class. The class
    is nested in the gap after the token ``slot``. ``is_slot`` is true if the token's element
    directly contains varying prose, rather than fixed text or links. ``prose_share`` is the
    fraction of the host's varying prose that it contains.
    """

    def build_outline_row(page_id: int, host: str, html: bytes) -> Iterator[tuple]:
        if tokens := parse_outline(html.decode(errors="replace")):
            keys, kinds, prose, _ = zip(*tokens, strict=True)
            yield page_id, host, keys, kinds, prose, list(Counter(keys).items())

    outlines = saved(
        map_rows(
            _select_pages_with_host(pages).filter("host <> ''").drop("url"),
            build_outline_row,
            _OUTLINES_SCHEMA,
        )
    )
    classes = _find_equivalence_classes(outlines)
    outlines_with_classes = salted_lookup(
        outlines, classes, ["host"], "page_id", "inner"
    )
    placements = map_rows(
        outlines_with_classes.select("host", "keys", "kinds", "prose", "classes"),
        _compute_placements,
        _PLACEMENTS_SCHEMA,
    )

    token_cols = ["host", "key", "class_id", "role"]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n", "held", "varying", "constant", "page_prose")
    ]
    host_window = Window.partitionBy("host")
    class_window = Window.partitionBy("host", "class_id")
    role_window = Window.partitionBy("host", "role")
    is_consistent = F.col("usual.in_order") & (
        F.col("usual.n") >= MIN_AGREEMENT * F.col("n")
    )
    has_variety = F.sum("varying").over(host_window) > MIN_VARIETY * F.sum(
        "constant"
    ).over(host_window)
    return (
        placements.withColumn("n", F.lit(1))
        .groupBy(*token_cols, "rank", "slot", "in_order")
        .agg(*sum_exprs)
        .groupBy(*token_cols)
        .agg(
            F.max(F.struct("n", "in_order", "rank", "slot")).alias("usual"), *sum_exprs
        )
        .repartition("host")
        .withColumns(
            {
                "is_valid": F.bool_and(is_consistent).over(class_window) & has_variety,
                "is_text": F.col("held").isNull(),
                "is_slot": F.sum("varying").over(role_window) > 0,
                "prose_share": F.try_divide("held", "page_prose"),
            }
        )
        .filter("is_valid")
        .select(
            *token_cols[:3],
            "usual.rank",
            "usual.slot",
            "is_text",
            "is_slot",
            "prose_share",
        )
    )


def extract_page_text(
    tokens: Sequence[Token], boilerplate_keys: set[int], slot_shares: dict[int, float]
) -> str:
    """Extract one page's article, given its template's non-slot elements and slot prose shares.

    Selection starts at the host's main slot, falling back to the element with the most prose. It
    then expands to the enclosing article element and past repeated elements, such as sections. A
    title directly before the selection is included, along with any lead text in between.
    """
    if not tokens:
        return ""
    keys, kinds, prose, texts = zip(*tokens, strict=True)
    elements, token_elements = _build_elements(keys, kinds, prose, boilerplate_keys)
    key_counts = Counter(element.key for element in elements)
    page_prose = sum(element.own for element in elements)

    def score_element(element: _Element) -> tuple[float, float]:
        prior = ARTICLE_PRIOR if element.in_main else 1
        weighted_share = prior * slot_shares.get(element.key, 0)
        return (
            weighted_share * (weighted_share >= MAIN_SLOT_SHARE),
            prior * element.held + weighted_share * page_prose,
        )

    body = max(elements, key=score_element)
    body = body.article or body
    while key_counts[body.key] > 1:
        body = body.parent
    titles = [
        e
        for e in elements
        if e.kind == TokenKind.TITLE and e.own and e.first < body.last
    ]
    title = titles[-1] if titles and titles[-1].parent.last >= body.last else body

    def is_article_text(index: int) -> bool:
        element = token_elements[index]
        if element.key in boilerplate_keys and not (
            element.kind == TokenKind.TITLE and element.article
        ):
            return False
        if index < body.first and element.box is not title.box:
            return False
        is_prose = prose[index] >= MIN_PROSE_SHARE * len(texts[index])
        return (
            is_prose or element.kind == TokenKind.TITLE or element.article is not None
        )

    span = range(min(title.first, body.first), body.last)
    return " ".join(
        texts[i] for i in span if kinds[i] == TokenKind.TEXT and is_article_text(i)
    )


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)).alias("host")
    return select_with_id(pages, "url", host, to_utf8_bytes("html"), key="page_id")


def _find_equivalence_classes(outlines: DataFrame) -> DataFrame:
    """Return each host's ``classes``: lists of two or more frequent keys with equal occurrence vectors."""
    vectors = saved(
        outlines.selectExpr("host", "page_id", "explode(counts) AS (key, n)")
        .groupBy("host", "key")
        .agg(
            F.count("*").alias("support"), F.sum(F.hash("page_id", "n")).alias("vector")
        )
        .filter(F.col("support") >= MIN_PAGES)
    )
    page_counts = vectors.filter(F.col("key") == ROOT_KEY).selectExpr(
        "host", "support AS n_pages"
    )
    return (
        salted_lookup(vectors, page_counts, ["host"], "key", "inner")
        .filter(F.col("support") >= MIN_SUPPORT * F.col("n_pages"))
        .groupBy("host", "support", "vector")
        .agg(F.collect_list("key").alias("members"))
        .filter("size(members) > 1")
        .groupBy("host")
        .agg(F.collect_list("members").alias("classes"))
    )


def _compute_placements(host, keys, kinds, prose, classes) -> Iterator[tuple]:
    """Yield the placement and prose counts of each equivalence class token in one page."""
    class_by_key = {
        key: class_id
        for members in classes
        for class_id in [min(members)]
        for key in members
    }
    placements, invalid_classes = _infer_nesting(keys, class_by_key)
    varying_prose = [
        n * (key not in class_by_key) for key, n in zip(keys, prose, strict=True)
    ]
    elements, token_elements = _build_elements(keys, kinds, varying_prose)
    container_prose = Counter()
    direct_prose = Counter()
    page_prose = sum(varying_prose)
    for element in elements:
        container_prose[element.key] = max(container_prose[element.key], element.held)
        direct_prose[element.key] += element.own
    for key, (index, rank, slot) in placements.items():
        placement = (
            token_elements[index].key,
            rank,
            slot,
            class_by_key[key] not in invalid_classes,
        )
        enclosed_prose = container_prose[key] if kinds[index] <= TokenKind.END else None
        yield host, key, class_by_key[key], *placement, enclosed_prose, direct_prose[
            key
        ], prose[index], page_prose


def _infer_nesting(
    keys: Sequence[int], class_by_key: dict[int, int]
) -> tuple[dict, set[int]]:
    """Return each key's first index, rank in its class and slot, plus the invalid class ids.

    A class is invalid if its tokens change order or slot, or if it is still open when the enclosing
    class continues.
    """
    class_sizes = Counter(class_by_key.values())
    placements: dict[int, tuple] = {}
    invalid_classes: set[int] = set()
    open_classes: dict[int, tuple] = {}
    for index, key in enumerate(keys):
        if (class_id := class_by_key.get(key)) is None:
            continue
        if class_id in open_classes:
            while (innermost := open_classes.popitem())[0] != class_id:
                invalid_classes.add(innermost[0])
            rank, slot, _ = innermost[1]
        else:
            rank = 0
            slot = next(reversed(open_classes.values()))[2] if open_classes else None
        if placements.setdefault(key, (index, rank, slot))[1:] != (rank, slot):
            invalid_classes.add(class_id)
        if rank + 1 < class_sizes[class_id]:
            open_classes[class_id] = rank + 1, slot, key
    return placements, invalid_classes | open_classes.keys()


@dataclass(slots=True, eq=False, repr=False)
class _Element:
    """An element spanning the tokens ``first`` to ``last``.

    ``own`` counts the prose directly inside it. ``held`` is the prose attributed to it as a
    container: a paragraph's prose counts towards its nearest enclosing container, ``box``.
    """

    key: int
    kind: int
    first: int
    parent: "_Element | None"
    box: "_Element | None" = None
    article: "_Element | None" = None
    in_main: bool = False
    last: int = 0
    own: int = 0
    held: int = 0


def _build_elements(
    keys, kinds, prose, boilerplate_keys=()
) -> tuple[list[_Element], list[_Element]]:
    """Return the elements in document order, and the element that each token belongs to."""
    elements, token_elements, current = [], [], None
    for index, kind in enumerate(kinds):
        if kind < TokenKind.END:
            parent = current
            current = _Element(keys[index], kind, index, current)
            current.box = parent.box if kind >= TokenKind.PARAGRAPH else current
            current.article = (
                current if kind == TokenKind.ARTICLE else parent and parent.article
            )
            current.in_main = kind in (TokenKind.MAIN, TokenKind.ARTICLE) or bool(
                parent and parent.in_main
            )
            elements.append(current)
        token_elements.append(current)
        if kind == TokenKind.END:
            current.last, current = index, current.parent
        elif prose[index] and current.key not in boilerplate_keys:
            current.own += prose[index]
            current.box.held += prose[index]
    return elements, token_elements
