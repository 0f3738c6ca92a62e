"""Cell ids of the worldwide H3 grid, computed with column expressions.

H3 lays a hexagonal lattice on each face of an icosahedron. A point is projected onto its face and
snapped to the lattice of the wanted resolution. Each step to the next coarser lattice leaves one digit,
the direction from parent to child, and the last step ends in one of 122 base cells. A base cell that
spans several faces counts directions as its home face does, so the digits are finally turned to match.

Lattice points are (i, j) along axes 120 degrees apart. Directions are 0 to 5, anticlockwise from i.
"""

import math
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.sphere import is_valid_coordinate, unit_vector
from lakewright.operators.rows import computed_once
from lakewright.runtime.small_tables import create_literal_df

# The H3 icosahedron, in radians: each face's centre (latitude, longitude) and the azimuth of its i axis.
_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)
# The base cells that are at home on a face: four inside every face, and those on the border that each
# band of five faces owns. Faces 0 and 19 also own the polar pentagons.
_INNER_CELLS = ((0, 0), (1, 0), (0, 1), (-1, -1))
_BORDER_CELLS = (
    ((1, 1), (-1, 0)),
    ((0, -1), (2, 0)),
    ((1, 1), (2, 0)),
    ((-1, 0), (0, -1)),
)
_POLAR_CELLS = ((0, (2, 0)), (19, (2, 0)))
# The corners of a face, where the pentagons lie, with the direction from there into the face.
_INWARD_DIRECTIONS = {(2, 0): 3, (0, 2): 5, (-2, -2): 1}
# A pentagon's five directions, anticlockwise from that of its home face.
_PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)
# The id's digit for each direction.
_DIGITS = "462315"

_BASE_SPACING = (3 - math.sqrt(5)) / 2
_ODD_LATTICE_ROTATION = math.asin(math.sqrt(3 / 28))
_UNIT_STEPS = ((1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1))
_MAX_RESOLUTION = 15


@cache
def _face_basis_vectors() -> np.ndarray:
    """For each face, three unit vectors: its centre, its i axis and the tangent a quarter turn from that."""
    frames = []
    for latitude, longitude, azimuth in _FACES:
        east = np.array([-math.sin(longitude), math.cos(longitude), 0.0])
        centre = np.array(
            [
                math.cos(latitude) * east[1],
                -math.cos(latitude) * east[0],
                math.sin(latitude),
            ]
        )
        i_axis = np.cross(centre, east) * math.cos(azimuth) + east * math.sin(azimuth)
        frames.append([centre, i_axis, np.cross(centre, i_axis)])
    return np.array(frames)


def _base_cell_centre(face: int, position: tuple[int, int]) -> np.ndarray:
    i, j = position
    point = (
        np.array(
            [1.0, (i - j / 2) * _BASE_SPACING, j * math.sqrt(3) / 2 * _BASE_SPACING]
        )
        @ _face_basis_vectors()[face]
    )
    return point / np.linalg.norm(point)


def _rotations_to_home_face(
    face: int, position: tuple[int, int], home: int
) -> list[int]:
    """The sixths of a turn from a face's directions to those of a base cell's home, by leading direction."""
    frames = _face_basis_vectors()
    if position in _INWARD_DIRECTIONS:
        corner = _base_cell_centre(face, position)
        start = frames[home][0]
        end = frames[face][0]
        angle = math.atan2(
            np.cross(start, end) @ corner,
            start @ end - (start @ corner) * (end @ corner),
        )
        fifths = round(angle / math.tau * 5)
        return [
            _PENTAGON_DIRECTIONS[
                (fifths + (leading - _INWARD_DIRECTIONS[position] + 3) % 6 - 3) % 5
            ]
            - leading
            for leading in range(6)
        ]
    if face == home:
        return [0] * 6
    outward, back = (
        math.atan2(*(frames[a] @ frames[b][0])[:0:-1])
        for a, b in ((face, home), (home, face))
    )
    return [round((back - outward) / math.tau * 6) + 3] * 6


@cache
def _build_base_cells() -> list[tuple]:
    """Each base cell on or beside a face: face, i, j, its number, and the turned digits for each leading digit.

    Base cells are numbered from north to south.
    """
    homes = [
        (face, cell)
        for face in range(20)
        for cell in (*_INNER_CELLS, *_BORDER_CELLS[face // 5])
    ]
    homes = sorted(
        [*homes, *_POLAR_CELLS], key=lambda home: -_base_cell_centre(*home)[2]
    )
    centres = np.array([_base_cell_centre(*home) for home in homes])
    positions = [(i, j) for i in range(-2, 3) for j in range(-2, 3) if abs(i - j) <= 2]
    rows = []
    for face in range(20):
        for position in positions:
            number = int(np.argmax(centres @ _base_cell_centre(face, position)))
            turns = [
                turn % 6
                for turn in _rotations_to_home_face(face, position, homes[number][0])
            ]
            turned = {
                leading: _DIGITS[turn:] + _DIGITS[:turn]
                for leading, turn in zip(_DIGITS, turns)
            }
            rows.append((face, *position, number, turned))
    return rows


def _project_to_faces(points: DataFrame) -> DataFrame:
    """Add each point's ``_face`` and its gnomonic coordinates ``_x`` and ``_y`` there, in base cell spacings."""
    heights = ", ".join(
        "_px * {}D + _py * {}D + _pz * {}D".format(*frame[0])
        for frame in _face_basis_vectors()
    )
    axes = [
        (face, *(frame[1:] / _BASE_SPACING).tolist())
        for face, frame in enumerate(_face_basis_vectors())
    ]
    axes = create_literal_df(
        points.sparkSession, axes, "_face int, _x array<double>, _y array<double>"
    )
    along = "(_px * {0}[0] + _py * {0}[1] + _pz * {0}[2]) / array_max(_heights)"
    return (
        points.select(
            "*",
            F.inline(F.array(F.when(is_valid_coordinate(), unit_vector()))).alias(
                "_px", "_py", "_pz"
            ),
        )
        .transform(computed_once, "_heights", F.expr(f"array({heights})"))
        .withColumn(
            "_face", F.expr("int(array_position(_heights, array_max(_heights))) - 1")
        )
        .join(F.broadcast(axes), "_face", "left")
        .select(
            *points.columns,
            "_face",
            *[F.expr(along.format(axis)).alias(axis) for axis in ("_x", "_y")],
        )
    )


def _nearest_lattice_point_sql(resolution: int) -> str:
    """The nearest lattice point, found as in ``hexgrid.cell_at``, with an empty path."""
    scale = math.sqrt(7) ** resolution
    twist = _ODD_LATTICE_ROTATION * (resolution % 2)
    x = f"(_x * {scale * math.cos(twist)}D + _y * {scale * math.sin(twist)}D)"
    y = f"(_y * {scale * math.cos(twist)}D - _x * {scale * math.sin(twist)}D) * sqrt(3)"
    falling = f"ceil({x} - {y})"
    rising = f"ceil({x} + {y})"
    upright = f"ceil(-2 * {x})"
    return f"int(rint(({rising} - {upright}) / 3)) AS _i, int(rint(({rising} - {falling}) / 3)) AS _j, 0L AS _path"


def _parent_lattice_point_sql(level: int) -> str:
    """The parent lattice point, and the path with this level's octal digit: the direction from parent to child."""
    weight, i, j = (
        (2, "3 * _i - _j", "_i + 2 * _j")
        if level % 2
        else (4, "2 * _i + _j", "3 * _j - _i")
    )
    by_residue = {
        (di + weight * dj) % 7: digit for (di, dj), digit in zip(_UNIT_STEPS, _DIGITS)
    }
    digits = ", ".join(by_residue.get(residue, "0") for residue in range(7))
    path = f"_path + get(array({digits}), pmod(_i + {weight} * _j, 7)) * {8 ** (_MAX_RESOLUTION - level)}L"
    return f"int(rint(({i}) / 7)) AS _i, int(rint(({j}) / 7)) AS _j, {path} AS _path"


def _with_h3_cell(
    projected: DataFrame, resolution: int, base_cells: DataFrame
) -> DataFrame:
    rows = projected.selectExpr(
        "*", f"inline(array(struct({_nearest_lattice_point_sql(resolution)})))"
    )
    for level in range(resolution, 0, -1):
        # As a generator, each step is opaque to Catalyst, which would otherwise expand the whole chain.
        rows = rows.selectExpr(
            "* EXCEPT (_i, _j, _path)",
            f"inline(array(struct({_parent_lattice_point_sql(level)})))",
        )

    header = (1 << 59) + (resolution << 52) + 8 ** (_MAX_RESOLUTION - resolution) - 1
    turned = f"translate(_digits, '{_DIGITS}', _turned[left(_digits, 1)])"
    cell = f"{header}L + _base * {8**_MAX_RESOLUTION}L + coalesce(bigint(conv({turned}, 8, 10)), 0)"
    return (
        rows.join(F.broadcast(base_cells), ["_face", "_i", "_j"], "left")
        .withColumn("_digits", F.conv("_path", 10, 8))
        .select(
            *projected.columns,
            F.expr(f"translate(hex({cell}), 'ABCDEF', 'abcdef')").alias(
                f"h3_r{resolution}"
            ),
        )
    )


def with_h3_cells(points: DataFrame, *resolutions: int) -> DataFrame:
    """Add ``h3_r<n>``, the point's H3 id at each resolution from 0 to 15; null unless it is on Earth.

    Nothing is shuffled; the only joins are to the fixed rows that describe the 20 faces and their base cells.
    """
    if not all(0 <= resolution <= _MAX_RESOLUTION for resolution in resolutions):
        raise ValueError(
            f"Resolutions run from 0 to {_MAX_RESOLUTION}, not {resolutions}"
        )
    schema = "_face int, _i int, _j int, _base int, _turned map<string,string>"
    rows = _project_to_faces(points)
    base_cells = create_literal_df(points.sparkSession, _build_base_cells(), schema)
    for resolution in resolutions:
        rows = _with_h3_cell(rows, resolution, base_cells)
    return rows.drop("_face", "_x", "_y")
