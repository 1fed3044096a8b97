"""Brute-force reference implementations that share no code with the library."""

import io
import re
import unicodedata
import zipfile
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from heapq import heappop, heappush


def amount(text):
    digits = (text or "").strip(" ").replace(".", "")
    if not re.fullmatch(r"[+-]?([0-9]+,?[0-9]*|,[0-9]+)", digits):
        return None
    value = Decimal(digits.replace(",", ".")).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(999)
    )
    return value if abs(value) < 10**8 else None


def day(text):
    date_match = re.fullmatch(
        r" *([0-9]{1,2})/([0-9]{1,2})/([1-9][0-9]{3}) *", text or ""
    )
    try:
        return date(*map(int, reversed(date_match.groups()))) if date_match else None
    except ValueError:
        return None


def unsigned(text):
    return (
        int(text)
        if re.fullmatch(r" *[0-9]+ *", text or "") and int(text) < 2**31
        else None
    )


def fold(text):
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    ).lower()


def parse_csv_records(content, num_columns):
    """Parse CSV bytes into unpadded records, skipping the header. Return None if malformed."""
    text = content.decode("latin-1")
    position = 0
    records = []
    blank_line_pattern = re.compile(r"[ \t]*(\r\n|\r|\n|\Z)")
    field_pattern = re.compile(
        r'(?:"((?:[^"]|"")*+)"|(?!"))([^;\r\n]*)(;|\r\n|\r|\n|\Z)'
    )
    while position < len(text):
        if blank_match := blank_line_pattern.match(text, position):
            position = blank_match.end()
            continue
        fields, delimiter = [], ";"
        while delimiter == ";":
            if not (field_match := field_pattern.match(text, position)):
                return None
            quoted, unquoted, delimiter = field_match.groups()
            fields.append((quoted or "").replace('""', '"') + unquoted)
            position = field_match.end()
        records.append(fields)
    return (
        records[1:]
        if records and all(len(r) <= num_columns for r in records[1:])
        else None
    )


def pad_records(records, num_columns):
    return [(*fields, *[""] * (num_columns - len(fields))) for fields in records or []]


def parse_archive_member(content, name, num_columns):
    """Return a ZIP member's status and unpadded records (None unless the status is 'ok')."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable", None
    try:
        records = parse_csv_records(
            zipfile.ZipFile(io.BytesIO(content)).read(name), num_columns
        )
    except KeyError:
        return "missing", None
    except zipfile.BadZipFile:
        return "damaged", None
    return ("malformed" if records is None else "ok"), records


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(prev[j] + 1, row[-1] + 1, prev[j - 1] + (left_char != right_char))
            )
    return row[-1]


def connected_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def page_rank(edges, iterations=20):
    """Compute PageRank over a list of (source, target) edges, weighted by multiplicity."""
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in nodes if not out_degree[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def shortest_paths(edges, start):
    """Run Dijkstra on (source, target, weight) edges and return (cost, hops) per reachable node."""
    adjacency = defaultdict(list)
    for source, target, weight in edges:
        adjacency[source].append((target, weight))
    distances, heap = {}, [(0, 0, start)]
    while heap:
        cost, hops, node = heappop(heap)
        if node not in distances:
            distances[node] = (cost, hops)
            for target, weight in adjacency[node]:
                heappush(heap, (cost + weight, hops + 1, target))
    return distances
