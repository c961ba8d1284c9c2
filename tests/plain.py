"""Naive pure-Python reference implementations of calculations that SQL cannot express."""

import io
import math
import struct
import zipfile
import zlib
from datetime import datetime, timedelta

FIT_EPOCH = datetime(1989, 12, 31)

# Field number, struct format code and null sentinel for each sample field.
FIT_FIELDS = {
    "timestamp": (253, "I", 2**32 - 1),
    "heart_rate": (3, "B", 255),
    "cadence": (4, "B", 255),
    "speed": (6, "H", 65535),
    "power": (7, "H", 65535),
    "distance": (5, "I", 2**32 - 1),
    "altitude": (2, "H", 65535),
    "position_lat": (0, "i", 2**31 - 1),
    "position_lon": (1, "i", 2**31 - 1),
}
_UNIT_CONVERTERS = {
    "timestamp": lambda raw: FIT_EPOCH + timedelta(seconds=raw),
    "speed": lambda raw: raw / 1000,
    "distance": lambda raw: raw / 100,
    "altitude": lambda raw: raw / 5 - 500,
    "position_lat": lambda raw: raw * 180 / 2**31,
    "position_lon": lambda raw: raw * 180 / 2**31,
}


def crc16(data):
    crc = 0
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0xA001 if crc & 1 else crc >> 1
    return crc


def extract_member(content):
    """Return ``(status, member name, bytes)`` for the recording in a ZIP or bare FIT file."""
    if content is None:
        return "missing", None, None
    if content[8:12] == b".FIT":
        return "bare", None, content
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = [name for name in archive.namelist() if name.lower().endswith(".fit")]
        if not names:
            return "no_member", None, None
        return "extracted", names[0], archive.read(names[0])
    except (zipfile.BadZipFile, zlib.error):
        return "bad_archive", None, None


def parse_messages(data):
    """Return FIT data messages as ``(message number, raw values)``, or None if parsing fails."""
    stream, messages = io.BytesIO(data), []
    try:
        while not stream.tell() or stream.tell() < len(data):
            header = _read_exact(stream, 12)
            header_size, body_size, signature = struct.unpack("<B3xI4s", header)
            if header_size not in (12, 14) or signature != b".FIT":
                return None
            header, body = header + _read_exact(stream, header_size - 12), _read_exact(
                stream, body_size
            )
            if struct.pack("<H", crc16(header + body)) != _read_exact(stream, 2):
                return None
            _read_messages(io.BytesIO(body), messages)
    except (EOFError, KeyError):
        return None
    return messages


def _read_exact(stream, size):
    data = stream.read(size)
    if len(data) < size:
        raise EOFError
    return data


def _read_messages(stream, messages):
    known_fields = {
        field_number: (name, code, sentinel)
        for name, (field_number, code, sentinel) in FIT_FIELDS.items()
    }
    definitions = {}
    for (header,) in iter(lambda: stream.read(1), b""):
        if header >> 6 == 1:
            byte_order = "<>"[_read_exact(stream, 2)[1]]
            message_number, field_count = struct.unpack(
                f"{byte_order}HB", _read_exact(stream, 3)
            )
            fields = [tuple(_read_exact(stream, 3)[:2]) for _ in range(field_count)]
            if header & 0x20:
                fields += [
                    (None, _read_exact(stream, 3)[1])
                    for _ in range(_read_exact(stream, 1)[0])
                ]
            definitions[header & 15] = message_number, byte_order, fields
            continue
        message_number, byte_order, fields = definitions[
            header >> 5 & 3 if header >> 7 else header & 15
        ]
        values = {}
        for field_number, size in fields:
            data = _read_exact(stream, size)
            if field_number in known_fields and (
                message_number == 20 or field_number == 253
            ):
                name, code, sentinel = known_fields[field_number]
                if (value := struct.unpack(byte_order + code, data)[0]) != sentinel:
                    values[name] = value
        previous_timestamps = (
            previous["timestamp"]
            for _, previous in reversed(messages)
            if "timestamp" in previous
        )
        if header >> 7 and (timestamp := next(previous_timestamps, None)) is not None:
            while timestamp % 32 != header % 32:
                timestamp += 1
            values.setdefault("timestamp", timestamp)
        messages.append((message_number, values))


def extract_samples(messages):
    """Convert FIT record messages to tuples in physical units and ``fit_records`` column order."""
    return [
        tuple(
            _UNIT_CONVERTERS.get(name, int)(raw[name]) if name in raw else None
            for name in FIT_FIELDS
        )
        for message_number, raw in messages
        if message_number == 20
    ]


def ascent_and_descent(altitudes, noise_threshold):
    reference, ascent, descent = altitudes[0], 0, 0
    for altitude in altitudes:
        if abs(altitude - reference) >= noise_threshold:
            ascent = ascent + max(altitude - reference, 0)
            descent = descent + max(reference - altitude, 0)
            reference = altitude
    return ascent, descent


def find_climbs(altitudes, min_gain, drop_threshold):
    """Find climbs by brute force and return the index ranges not contained in another climb."""
    climbs = {}
    for start, start_altitude in enumerate(altitudes):
        peak = start_altitude
        for end in range(start + 1, len(altitudes)):
            if (
                altitudes[end] <= start_altitude
                or peak - altitudes[end] >= drop_threshold
            ):
                break
            if altitudes[end] > peak and altitudes[end] - start_altitude >= min_gain:
                climbs[start] = end
            peak = max(peak, altitudes[end])
    return [
        (a, b)
        for a, b in climbs.items()
        if not any(c < a and d >= b for c, d in climbs.items())
    ]


def distance_to_segment(point, start, end):
    dx, dy = end[0] - start[0], end[1] - start[1]
    dot_product = (point[0] - start[0]) * dx + (point[1] - start[1]) * dy
    fraction = min(max(dot_product / (dx**2 + dy**2), 0), 1) if start != end else 0
    return math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy))


def douglas_peucker_count(points, tolerance):
    retained_indices = {0, len(points) - 1}
    stack = [(0, len(points) - 1)]
    while stack:
        start, end = stack.pop()
        endpoints = points[start], points[end]
        distances = [
            (distance_to_segment(points[i], *endpoints), i)
            for i in range(start + 1, end)
        ]
        max_distance, split_index = max(distances, default=(0, None))
        if max_distance > tolerance:
            retained_indices.add(split_index)
            stack += [(start, split_index), (split_index, end)]
    return len(retained_indices)


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted([component_by_node[a], component_by_node[b]], key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node
