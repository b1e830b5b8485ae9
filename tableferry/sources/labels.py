"""A compact set of write labels. Numbered labels, such as those of streaming batches, are stored as ranges."""

import re
from collections.abc import Iterable

# Maps each label template (the label without its first number) to inclusive ``[start, end]`` ranges.
LabelSet = dict[str, list[list[int]]]


def holds(labels: LabelSet, label: str) -> bool:
    template, number = _parse_label(label)
    return any(start <= number <= end for start, end in labels.get(template, ()))


def add_labels(labels: LabelSet, new_labels: Iterable[str]) -> LabelSet:
    labels = dict(labels)
    for template, number in map(_parse_label, new_labels):
        ranges = []
        for start, end in sorted([*labels.get(template, ()), [number, number]]):
            if ranges and start <= ranges[-1][1] + 1:
                ranges[-1][1] = max(ranges[-1][1], end)
            else:
                ranges.append([start, end])
        labels[template] = ranges
    return labels


def _parse_label(label: str) -> tuple[str, int]:
    if match := re.search("0|[1-9][0-9]*", label):
        return f"{match.start()}:{label[: match.start()]}{label[match.end() :]}", int(
            match[0]
        )
    return f":{label}", 0
