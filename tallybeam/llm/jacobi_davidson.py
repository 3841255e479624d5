"""Matrix-free solver for the largest eigenpairs of a positive semi-definite matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). Each matrix product is a full pass
over the data, so every step multiplies a whole block of vectors at once.

1. Rayleigh-Ritz finds the best approximations within a small search space.
2. Leading Ritz pairs whose residuals have reached rounding error are locked, and the search continues in their
   orthogonal complement.
3. For the next pairs, a few MINRES iterations solve the correction equation (I - PP')(A - sI)(I - PP') t = -r, where
   P holds the locked and current Ritz vectors. The corrections extend the search space.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

_ROUNDING_TOLERANCE = 32 * np.finfo(float).eps
# Eigenvalues below this fraction of the largest are numerically zero.
_ZERO_TOLERANCE = 1e-20
# Cached products carry rounding error proportional to the largest eigenvalue in their search space. They must be
# recomputed to resolve eigenvalues below this fraction of it.
_RESOLUTION_TOLERANCE = 1e-3
# Extra vectors per block keep the last requested eigenpair from stalling on a nearby eigenvalue.
_GUARD_VECTORS = 8
_BLOCKS_IN_SPACE, _BLOCKS_AFTER_RESTART = 12, 4
_MAX_INNER_STEPS, _MAX_OUTER_STEPS = 8, 500


def compute_leading_eigenpairs(
    multiply: LinearOperator, dimensions: int, count: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Fewer eigenpairs are returned if the remaining eigenvalues are zero.
    """
    rng = np.random.default_rng(seed)
    block_size = count + _GUARD_VECTORS
    eigenvalues = np.zeros(0)
    locked = np.zeros((dimensions, 0))
    basis = _orthonormalise_candidates(
        rng.standard_normal((dimensions, block_size)), locked, rng
    )
    products, scale = multiply(basis), 0.0

    for step in range(1, _MAX_OUTER_STEPS + 1):
        ritz_values, basis, products, asymmetry = _rayleigh_ritz(
            basis, _project_out(locked, products)
        )
        scale = max(scale, ritz_values[0])
        largest = eigenvalues.max(initial=ritz_values[0])
        if scale <= _ZERO_TOLERANCE * largest:
            break
        residuals = products - basis * ritz_values
        tolerance = _ROUNDING_TOLERANCE * np.sqrt(
            largest * scale
        ) + asymmetry * np.sqrt(dimensions / len(ritz_values))
        is_resolved = ritz_values >= _RESOLUTION_TOLERANCE * scale
        num_converged = np.logical_and.accumulate(
            is_resolved & (np.linalg.norm(residuals, axis=0) <= tolerance)
        ).sum()
        eigenvalues = np.append(eigenvalues, ritz_values[:num_converged])
        locked = np.hstack([locked, basis[:, :num_converged]])
        if len(eigenvalues) >= min(count, dimensions):
            break

        needs_restart = len(ritz_values) >= _BLOCKS_IN_SPACE * block_size
        active = slice(
            num_converged,
            (
                num_converged + _BLOCKS_AFTER_RESTART * block_size
                if needs_restart
                else None
            ),
        )
        ritz_values = ritz_values[active]
        basis = basis[:, active]
        products = products[:, active]
        residuals = residuals[:, active]
        if not is_resolved[num_converged]:
            products, scale = multiply(basis), 0.0
            continue
        deflation_basis = np.hstack([locked, basis[:, :block_size]])
        corrections = _solve_correction_equations(
            multiply,
            deflation_basis,
            ritz_values[:block_size],
            residuals[:, :block_size],
            min(step + 1, _MAX_INNER_STEPS),
        )
        new_vectors = _orthonormalise_candidates(
            corrections, np.hstack([locked, basis]), rng
        )
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, multiply(new_vectors)])
    else:
        raise ArithmeticError(
            f"only {len(eigenvalues)} of {count} eigenpairs converged in {_MAX_OUTER_STEPS} steps"
        )

    top_indices = np.argsort(-eigenvalues, kind="stable")[:count]
    return eigenvalues[top_indices], locked[:, top_indices]


def minres(multiply: LinearOperator, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Minimise the residual of ``multiply(x) = rhs`` for each column, using ``steps`` MINRES iterations.

    Each column may have its own symmetric, possibly indefinite matrix. The Lanczos recurrence reduces it to
    tridiagonal form, and Givens rotations update the least-squares solution (Paige and Saunders, 1975).
    """
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    residual = np.linalg.norm(rhs, axis=0)
    vector = _safe_divide(rhs, residual)
    off_diagonal = 0.0
    cosine = 1.0
    prev_cosine = 1.0
    sine = 0.0
    prev_sine = 0.0
    for _ in range(steps):
        product = multiply(vector)
        diagonal = (vector * product).sum(axis=0)
        next_vector = product - diagonal * vector - off_diagonal * prev_vector
        next_off_diagonal = np.linalg.norm(next_vector, axis=0)
        # Stop updating converged columns, where only rounding error remains.
        next_off_diagonal *= next_off_diagonal > _ROUNDING_TOLERANCE * np.linalg.norm(
            product, axis=0
        )

        superdiagonal = sine * diagonal + cosine * prev_cosine * off_diagonal
        unrotated = cosine * diagonal - sine * prev_cosine * off_diagonal
        pivot = np.hypot(unrotated, next_off_diagonal)
        next_direction = (
            vector
            - superdiagonal * direction
            - prev_sine * off_diagonal * prev_direction
        )
        direction, prev_direction = _safe_divide(next_direction, pivot), direction
        cosine, prev_cosine = _safe_divide(unrotated, pivot), cosine
        sine, prev_sine = _safe_divide(next_off_diagonal, pivot), sine

        solution = solution + cosine * residual * direction
        residual = -sine * residual
        prev_vector = vector
        vector = _safe_divide(next_vector, next_off_diagonal)
        off_diagonal = next_off_diagonal
    return solution


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return the Ritz values in descending order, the Ritz vectors, their matrix products, and the asymmetry.

    The asymmetry of the projected matrix estimates the rounding error in the products.
    """
    projected = basis.T @ products
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    rotation = rotation[:, ::-1]
    return (
        ritz_values[::-1],
        basis @ rotation,
        products @ rotation,
        np.linalg.norm(projected - projected.T, 2),
    )


def _solve_correction_equations(
    multiply: LinearOperator,
    deflation_basis: np.ndarray,
    ritz_values: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    # Ritz values underestimate their eigenvalues. Shift upwards so early steps don't converge to an interior one.
    shifts = ritz_values + np.linalg.norm(residuals, axis=0)

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(deflation_basis, vectors)
        return _project_out(deflation_basis, multiply(vectors) - shifts * vectors)

    return minres(
        apply_projected_operator, -_project_out(deflation_basis, residuals), steps
    )


def _orthonormalise_candidates(
    candidates: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return orthonormal columns that extend ``basis``, replacing linearly dependent candidates with random vectors."""
    dimensions, basis_size = basis.shape
    for candidate in candidates.T[: dimensions - basis_size]:
        residual = _project_out(basis, candidate)
        if np.linalg.norm(residual) <= 1e-8 * np.linalg.norm(candidate):
            residual = _project_out(basis, rng.standard_normal(dimensions))
        residual = _project_out(basis, residual)
        basis = np.column_stack([basis, residual / np.linalg.norm(residual)])
    return basis[:, basis_size:]


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
