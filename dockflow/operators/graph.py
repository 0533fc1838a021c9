"""The directed station graph: edges, degrees, components, triangles, PageRank, hops.

Edges are trip counts per ordered station pair, so the graph is bounded by
the number of station pairs however many trips there are. Iterative
algorithms run as repeated DataFrame joins and aggregations; each round's
result is checkpointed to the shared checkpoint folder, which keeps the plan
short and lets a lost executor recompute from the last round instead of from
the trips. Convergence tests are single-number actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.cleaning import over_clean_trips
from dockflow.session import checkpoint_root, scratch_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write a round's table to the shared checkpoint folder and read it back.

    A checkpoint keeps the size that Spark estimated for it, and estimates of
    repeated self-joins multiply from round to round; a stored table has its
    true size, so small ones are also joined without a shuffle.
    """
    path = f"{scratch_dir(df.sparkSession, 'graph')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def station_edges(trips: DataFrame) -> DataFrame:
    """One edge per ordered (start, end) station pair, weighted by trips; round trips are self-loops."""
    return (trips.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def station_vertices(edges: DataFrame) -> DataFrame:
    """Every id that is an edge endpoint."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def edges_without_loops(edges: DataFrame) -> DataFrame:
    """Edges whose ends differ."""
    return edges.filter(F.col("src") != F.col("dst"))


def in_degree_table(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("inDegree"))


def out_degree_table(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outDegree"))


def degree_table(edges: DataFrame) -> DataFrame:
    """Edges at each vertex, either direction; a self-loop counts twice."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def _top(df: DataFrame, column: str, n: int) -> DataFrame:
    return df.orderBy(F.desc(column), "id").limit(n)


def in_degrees(edges: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` vertices with the most incoming edges (weight ignored), ties by id."""
    return _top(in_degree_table(edges), "inDegree", n)


def out_degrees(edges: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` vertices with the most outgoing edges, ties by id."""
    return _top(out_degree_table(edges), "outDegree", n)


def degrees(edges: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` vertices with the highest total degree, ties by id."""
    return _top(degree_table(edges), "degree", n)


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree of every vertex, 0 when none, in one aggregation."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )).alias("e")).select("e.*")
    return (ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                   F.sum("o").cast("long").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def propagate_min(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Spread the smallest label along ``links`` (src -> dst) until no label changes.

    ``vertices`` has ``id, label``, each label once; links only join vertices
    present there. A vertex also takes the label of the vertex that its own
    label names, which the same path brings, so labels cross long paths in
    leaps.
    """
    # Labels only ever decrease, so an unchanged sum means no label changed.
    label_sum = F.sum(F.col("label").cast("decimal(38,0)"))
    labels = stored(vertices.select("id", F.col("label").alias("name"), "label"))
    total = labels.agg(label_sum).first()[0]
    while True:
        linked = (links.join(labels, links["src"] == labels["id"])
                  .select(links["dst"].alias("id"), F.lit(None).alias("name"), labels["label"]))
        named = labels.select("name", F.col("label").alias("further"))
        leaps = (labels.select("id", F.col("label").alias("name")).join(named, "name")
                 .select("id", F.lit(None).alias("name"), F.col("further").alias("label")))
        labels = stored(labels.unionByName(linked).unionByName(leaps).groupBy("id")
                             .agg(F.max("name").alias("name"), F.min("label").alias("label")))
        updated_total = labels.agg(label_sum).first()[0]
        if updated_total == total:
            return labels.select("id", "label")
        total = updated_total


def weak_components(edges: DataFrame) -> DataFrame:
    """Component of each vertex ignoring direction: the smallest id it connects to."""
    links = edges_without_loops(edges).select("src", "dst")
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    labels = propagate_min(station_vertices(edges).select("id", F.col("id").alias("label")), stored(both))
    return labels.select("id", F.col("label").alias("component"))


class ComponentsNotConverged(RuntimeError):
    """Raised when strongly connected components need more rounds than allowed."""


class RanksNotConverged(RuntimeError):
    """Raised when PageRank needs more rounds than allowed."""


def _links_among(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """The links whose two ends are both in ``vertices``."""
    return stored(links.join(vertices.select(F.col("id").alias("src")), "src", "left_semi")
                       .join(vertices.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst"))


def _trim_dead_ends(vertices: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vertices and links left when those without a link in or a link out are removed until none is left."""
    left = vertices.count()
    while left:
        kept = stored(links.select(F.col("src").alias("id")).distinct()
                           .join(links.select(F.col("dst").alias("id")), "id", "left_semi"))
        before, left = left, kept.count()
        vertices = kept
        if left == before:
            break
        links = _links_among(links, kept)
    return vertices, links


def strong_components(edges: DataFrame, max_iter: int = 10) -> DataFrame:
    """Strongly connected component of every vertex, labelled by its smallest id.

    Each round first removes dead ends, each of which is its own component.
    Then every vertex takes the smallest hashed id that reaches it. The
    vertices that keep their own are roots; walking links backward from a root
    among the vertices it labelled finds exactly its component. Components
    never cross labels, so the rest falls apart into parts that the next round
    settles side by side; hashing makes the parts shrink fast whatever the
    order of ids along a chain. ``max_iter`` bounds the rounds; if vertices
    remain after that the job fails rather than return partial labels.
    """
    links = stored(edges_without_loops(edges).select("src", "dst").distinct())
    remaining = stored(station_vertices(edges))
    components = remaining.limit(0).select("id", F.col("id").alias("component"))
    hashed = F.xxhash64("id")
    for rounds_left in range(max_iter, -1, -1):
        core, links = _trim_dead_ends(remaining, links)
        alone = remaining.join(core, "id", "left_anti").select("id", F.col("id").alias("component"))
        components = stored(components.unionByName(alone))
        if core.isEmpty():
            return components
        if not rounds_left:
            break
        labels = propagate_min(core.select("id", hashed.alias("label")), links)
        links = stored(links.join(labels.select(F.col("id").alias("src"), F.col("label").alias("from")), "src")
                            .join(labels.select(F.col("id").alias("dst"), F.col("label").alias("to")), "dst")
                            .filter(F.col("from") == F.col("to")).select("src", "dst"))
        reached = frontier = stored(labels.filter(F.col("label") == hashed))
        while not frontier.isEmpty():
            frontier = stored(links.join(frontier, links["dst"] == frontier["id"])
                                   .select(links["src"].alias("id"), "label").distinct()
                                   .join(reached, "id", "left_anti"))
            reached = stored(reached.unionByName(frontier))
        smallest = reached.groupBy("label").agg(F.min("id").alias("component"))
        components = components.unionByName(reached.join(smallest, "label").select("id", "component"))
        remaining = stored(core.join(reached, "id", "left_anti"))
        links = _links_among(links, remaining)
    raise ComponentsNotConverged(f"strongly connected components not final after {max_iter} rounds")


def component_sizes(components: DataFrame) -> DataFrame:
    """Vertices per component label."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("n_stations"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph (no loops, no repeats).

    Each undirected edge is oriented from the endpoint of lower (degree, id)
    to the higher one, which bounds every vertex's out-neighbourhood by the
    square root of twice the edge count. A triangle is then found exactly once,
    on its lowest edge, as the intersection of the two endpoints'
    out-neighbour sets; no wedge or pair list is materialised.
    """
    und = (edges_without_loops(edges)
           .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    und = _checkpoint(und)
    deg = (und.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("d")))
    ranked = (und.join(deg.select(F.col("id").alias("a"), F.col("d").alias("da")), "a")
              .join(deg.select(F.col("id").alias("b"), F.col("d").alias("db")), "b"))
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                             F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("w"))
    oriented = _checkpoint(oriented)
    nbrs = oriented.groupBy("u").agg(F.collect_set("w").alias("n"))
    with_sets = (oriented.join(nbrs.select("u", F.col("n").alias("nu")), "u")
                 .join(nbrs.select(F.col("u").alias("w"), F.col("n").alias("nw")), "w", "left")
                 .select("u", "w", F.array_intersect("nu", F.coalesce("nw", F.array().cast("array<int>"))).alias("c")))
    hits = with_sets.select(F.explode(F.array(
        F.struct(F.col("u").alias("id"), F.size("c").cast("long").alias("k")),
        F.struct(F.col("w").alias("id"), F.size("c").cast("long").alias("k")),
    )).alias("h")).select("h.*").unionByName(
        with_sets.select(F.explode("c").alias("id"), F.lit(1).cast("long").alias("k")))
    per_vertex = hits.groupBy("id").agg(F.sum("k").alias("count"))
    return (station_vertices(edges).join(per_vertex, "id", "left")
            .select("id", F.coalesce("count", F.lit(0).cast("long")).alias("count")))


def busiest_origin(edges: DataFrame):
    """The station with the most departing trips (its total outgoing weight), ties to the smallest id.

    Read from the edge table, whose weights are trip counts, so no pass over
    the trips is needed; None for an empty graph.
    """
    row = (edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("n"))
           .orderBy(F.desc("n"), "id").select("id").first())
    return None if row is None else row[0]


def hop_distances(edges: DataFrame, source) -> DataFrame:
    """Fewest directed edges from ``source`` to each vertex; NULL when unreachable.

    Breadth-first search: each level joins the frontier with the links and
    keeps ids not reached before.
    """
    links = _checkpoint(edges.select("src", "dst").distinct())
    vertices = station_vertices(edges)
    reached = _checkpoint(vertices.filter(F.col("id") == F.lit(source)).select("id", F.lit(0).alias("hops")))
    frontier = reached
    level = 0
    while not frontier.isEmpty():
        level += 1
        nxt = (links.join(frontier, links["src"] == frontier["id"]).select(links["dst"].alias("id")).distinct()
               .join(reached, "id", "left_anti").select("id", F.lit(level).alias("hops")))
        frontier = _checkpoint(nxt)
        reached = _checkpoint(reached.unionByName(frontier))
    return vertices.join(reached, "id", "left").select("id", F.col("hops").cast("int"))


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 5e-7, max_iter: int = 2000) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    ``rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v)/W(u) + dangling/N)``.
    Power iteration, one checkpointed rank table per round. It stops when the
    total (L1) change of a round is small enough that every rank is within
    ``rel_tol`` (relative) of the fixed point: the L1 error after a round is
    at most ``change * d / (1 - d)``, and no rank is below ``(1 - d) / N``.
    """
    totals = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    vertices = _checkpoint(
        station_vertices(edges).join(totals.select(F.col("src").alias("id"), F.lit(False).alias("has_out")),
                                     "id", "left")
        .select("id", F.col("has_out").isNull().alias("dangling")))
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    transitions = _checkpoint(edges.join(totals, "src")
                              .select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p")))
    tol = rel_tol * (1 - damping) / n * (1 - damping) / damping
    ranks = _checkpoint(vertices.select("id", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.agg(F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        flow = (transitions.join(ranks, transitions["src"] == ranks["id"])
                .groupBy(transitions["dst"].alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        updated = _checkpoint(
            vertices.join(flow, "id", "left")
            .select("id", "dangling",
                    ((1 - damping) / n + damping * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n)))
                    .alias("rank")))
        # One pass gives the round's L1 change and the dangling mass the next round spreads.
        delta, dangling = (updated.join(ranks.select("id", F.col("rank").alias("old")), "id")
                           .agg(F.sum(F.abs(F.col("rank") - F.col("old"))),
                                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)))
                           .first())
        ranks = updated
        if delta is None or delta < tol:
            return ranks.select("id", "rank")
    raise RanksNotConverged(f"ranks still changed after {max_iter} rounds")


# DuckDB SQL for the graph results, over a view named ``rentals``; the
# iterative ones are stated through recursive reachability, which suits
# small graphs only.
_EDGES = """
, edges AS (SELECT start_station_id AS src, end_station_id AS dst, count(*) AS weight
            FROM clean_trips GROUP BY 1, 2),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"""

STATION_EDGES_SQL = over_clean_trips(f"{_EDGES.lstrip()} SELECT src, dst, weight FROM edges")
STATION_VERTICES_SQL = over_clean_trips(f"{_EDGES.lstrip()} SELECT id FROM vertices")
EDGES_WITHOUT_LOOPS_SQL = over_clean_trips(f"{_EDGES.lstrip()} SELECT src, dst, weight FROM edges WHERE src <> dst")
IN_DEGREES_SQL = over_clean_trips(
    f"{_EDGES.lstrip()} SELECT dst AS id, count(*) AS inDegree FROM edges GROUP BY dst "
    "ORDER BY inDegree DESC, id LIMIT 30")
OUT_DEGREES_SQL = over_clean_trips(
    f"{_EDGES.lstrip()} SELECT src AS id, count(*) AS outDegree FROM edges GROUP BY src "
    "ORDER BY outDegree DESC, id LIMIT 30")
DEGREES_SQL = over_clean_trips(
    f"{_EDGES.lstrip()} SELECT id, count(*) AS degree FROM "
    "(SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id ORDER BY degree DESC, id LIMIT 30")
STATION_GRAPH_SQL = over_clean_trips(f"""{_EDGES.lstrip()}
SELECT v.id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
       coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
FROM vertices v
LEFT JOIN (SELECT dst, count(*) AS n FROM edges GROUP BY dst) i ON v.id = i.dst
LEFT JOIN (SELECT src, count(*) AS n FROM edges GROUP BY src) o ON v.id = o.src""")

STRONG_COMPONENTS_SQL = over_clean_trips(f"""{_EDGES.lstrip()},
reach AS (SELECT * FROM (
  WITH RECURSIVE r(s, d) AS (SELECT src, dst FROM edges UNION SELECT r.s, e.dst FROM r JOIN edges e ON r.d = e.src)
  SELECT s, d FROM r))
SELECT v.id, CAST(least(v.id, coalesce(min(a.s), v.id)) AS INTEGER) AS component
FROM vertices v
LEFT JOIN reach a ON a.d = v.id AND EXISTS (SELECT 1 FROM reach b WHERE b.s = v.id AND b.d = a.s)
GROUP BY v.id""")

COMPONENT_SIZES_SQL = f"""
SELECT component, count(*) AS n_stations FROM ({STRONG_COMPONENTS_SQL}) GROUP BY component"""

WEAK_COMPONENTS_SQL = over_clean_trips(f"""{_EDGES.lstrip()},
und AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
reach AS (SELECT * FROM (
  WITH RECURSIVE r(s, d) AS (SELECT a, b FROM und UNION SELECT r.s, u.b FROM r JOIN und u ON r.d = u.a)
  SELECT s, d FROM r))
SELECT v.id, CAST(least(v.id, coalesce(min(r.s), v.id)) AS INTEGER) AS component
FROM vertices v LEFT JOIN reach r ON r.d = v.id GROUP BY v.id""")

TRIANGLE_COUNTS_SQL = over_clean_trips(f"""{_EDGES.lstrip()},
und AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
tri AS (SELECT e1.a, e1.b, e2.b AS c FROM und e1 JOIN und e2 ON e1.a = e2.a AND e1.b < e2.b
        JOIN und e3 ON e3.a = e1.b AND e3.b = e2.b),
hits AS (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
SELECT v.id, count(h.id) AS count FROM vertices v LEFT JOIN hits h ON h.id = v.id GROUP BY v.id""")

HUB_HOP_DISTANCES_SQL = over_clean_trips(f"""{_EDGES.lstrip()},
hub AS (SELECT start_station_id AS id FROM clean_trips GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
bfs AS (SELECT * FROM (
  WITH RECURSIVE b(id, hops) AS (
    SELECT id, 0 FROM hub
    UNION SELECT e.dst, b.hops + 1 FROM b JOIN edges e ON e.src = b.id
    WHERE b.hops < (SELECT count(*) FROM vertices))
  SELECT id, min(hops) AS hops FROM b GROUP BY id))
SELECT v.id, CAST(bfs.hops AS INTEGER) AS hops FROM vertices v LEFT JOIN bfs ON bfs.id = v.id""")
