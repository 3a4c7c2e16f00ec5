"""Per-host URL path template tree: merges statistically similar branches and computes template purity."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

# The template is stored on every URL, so larger sibling groups are abbreviated to their first member and size.
_MAX_LISTED_NAMES = 128


@dataclass(frozen=True)
class TreeSettings:
    """Settings for path generalisation and template rejection.

    A segment stays literal if at least `min_support` of the host's URLs have it at that depth. A tree with more than
    `task_shapes` generalised paths is split into subtrees across several tasks, which does not affect the results.

    Sibling branches are merged unless their bad-label rates differ by more than `merge_z` standard errors. A
    template's rate is smoothed towards the rest of its host using `smoothing` pseudo-counts, and that baseline is
    smoothed towards `prior` in the same way. A template is rejected if its smoothed rate is at least `reject_at`.
    """

    min_support: int = 3
    task_shapes: int = 5_000
    merge_z: float = 1.96
    smoothing: float = 4.0
    prior: float = 0.2
    reject_at: float = 0.8


@dataclass
class _Labels:
    count: int = 0
    bad: int = 0

    def __add__(self, other: "_Labels") -> "_Labels":
        return _Labels(self.count + other.count, self.bad + other.bad)

    def differ(self, other: "_Labels", z_threshold: float) -> bool:
        """Return whether the bad-label rates differ by a two-proportion z-test. False if either sample is empty."""
        pooled = self + other
        diff = self.bad * other.count - other.bad * self.count
        return (
            diff**2 * pooled.count
            > z_threshold**2
            * pooled.bad
            * (pooled.count - pooled.bad)
            * self.count
            * other.count
        )


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    shapes: list[int] = field(default_factory=list)
    here: _Labels = field(default_factory=_Labels)
    below: _Labels = field(default_factory=_Labels)


def infer_templates(
    shapes: Sequence[dict],
    settings: TreeSettings,
    prefix: str = "",
    host_totals: dict | None = None,
) -> list[dict]:
    """Return the `template` and `purity` for each of a host's path shapes (segments, labelled, bad).

    If the shapes cover only a subtree, pass its template as `prefix` and the host's label counts (labelled, bad)
    as `host_totals`.
    """
    root = _Node()
    for shape_index, shape in enumerate(shapes):
        _insert_path(
            root,
            shape_index,
            shape["segments"],
            _Labels(shape["labelled"], shape["bad"]),
        )
    total = (
        _Labels(host_totals["labelled"], host_totals["bad"])
        if host_totals
        else root.below
    )

    def smooth_rate(bad: int, count: int, prior_rate: float) -> float:
        return (bad + settings.smoothing * prior_rate) / (count + settings.smoothing)

    results_by_shape = {}
    for template, node in _iter_merged_templates(root, prefix, settings.merge_z):
        baseline_rate = smooth_rate(
            total.bad - node.here.bad, total.count - node.here.count, settings.prior
        )
        result = {
            "template": template,
            "purity": smooth_rate(node.here.bad, node.here.count, baseline_rate),
        }
        results_by_shape |= dict.fromkeys(node.shapes, result)
    return [results_by_shape[shape_index] for shape_index in range(len(shapes))]


def group_siblings(
    siblings: Iterable[tuple[str, Iterable[dict]]], z_threshold: float
) -> Iterator[dict]:
    """Merge labelled siblings like `infer_templates`, keeping only the current group's counts in memory.

    `siblings` must be sorted by bad-label rate, each with its counts (place, labelled, bad). Yields every `name`
    with its group's `first` member. The first member's record also has `title`, the group's name in a template.
    """
    names, group_size, group_counts = [], 0, {}
    for name, rows in siblings:
        counts = {row["place"]: _Labels(row["labelled"], row["bad"]) for row in rows}
        if group_size and not any(
            group_counts[key].differ(labels, z_threshold)
            for key, labels in counts.items()
            if key in group_counts
        ):
            for key, labels in counts.items():
                group_counts[key] = group_counts.get(key, _Labels()) + labels
            group_size += 1
            if group_size <= _MAX_LISTED_NAMES:
                names.append(name)
            yield {"name": name, "first": names[0], "title": None}
            continue
        if group_size:
            yield {
                "name": names[0],
                "first": names[0],
                "title": _format_group_name(names, group_size),
            }
        names, group_size, group_counts = [name], 1, counts
    if group_size:
        yield {
            "name": names[0],
            "first": names[0],
            "title": _format_group_name(names, group_size),
        }


def _format_group_name(names: Sequence[str], group_size: int) -> str:
    if group_size > _MAX_LISTED_NAMES:
        return f"({names[0]}|+{group_size - 1} more)"
    return names[0] if group_size == 1 else f"({'|'.join(sorted(names))})"


def _insert_path(
    node: _Node, shape_index: int, segments: Sequence[str], labels: _Labels
) -> None:
    node.below += labels
    for segment in segments:
        node = node.children.setdefault(segment, _Node())
        node.below += labels
    node.here += labels
    node.shapes.append(shape_index)


def _iter_merged_templates(
    root: _Node, prefix: str, z_threshold: float
) -> Iterator[tuple[str, _Node]]:
    """Merge siblings top-down and yield (template, node) for every node where a path ends."""
    stack = [(prefix, root)]
    while stack:
        template, node = stack.pop()
        if node.shapes:
            yield template or "/", node
        for names, child in _merge_similar_siblings(node.children, z_threshold):
            stack.append((f"{template}/{_format_group_name(names, len(names))}", child))


def _merge_similar_siblings(
    children: dict[str, _Node], z_threshold: float
) -> list[tuple[list[str], _Node]]:
    """Sort branches by bad-label rate and merge each into the previous group if they are similar.

    Unlabelled branches are never merged.
    """
    labelled = [name for name, child in children.items() if child.below.count]
    groups = []
    for name in sorted(
        labelled,
        key=lambda name: (children[name].below.bad / children[name].below.count, name),
    ):
        if groups and _are_similar(groups[-1][1], children[name], z_threshold):
            groups[-1][0].append(name)
            _merge_subtree(groups[-1][1], children[name])
        else:
            groups.append(([name], children[name]))
    return groups + [
        ([name], child) for name, child in children.items() if not child.below.count
    ]


def _align_nodes(left_root: _Node, right_root: _Node) -> list[tuple[_Node, _Node]]:
    """Return the pairs of nodes that have the same relative path in both subtrees."""
    pairs = [(left_root, right_root)]
    for left, right in pairs:
        pairs += [
            (left.children[name], child)
            for name, child in right.children.items()
            if name in left.children
        ]
    return pairs


def _are_similar(left_root: _Node, right_root: _Node, z_threshold: float) -> bool:
    pairs = _align_nodes(left_root, right_root)
    return not any(
        left.below.differ(right.below, z_threshold)
        or left.here.differ(right.here, z_threshold)
        for left, right in pairs
    )


def _merge_subtree(target_root: _Node, source_root: _Node) -> None:
    for target, source in _align_nodes(target_root, source_root):
        target.here += source.here
        target.below += source.below
        target.shapes += source.shapes
        target.children = source.children | target.children
