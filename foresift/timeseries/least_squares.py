"""Conditional least-squares estimation of several ARMA orders for a single short series.

Pre-sample values and residuals are assumed to be zero, so all orders are compared on the same observations.
The residuals are then the output of a single rational filter, which is applied to all orders at once
with a damped Fourier transform, avoiding a loop over time.
"""

from __future__ import annotations

import numpy as np

from foresift.runtime import register_module_by_value

register_module_by_value(__name__)

_MAX_ITERATIONS = 60
_MIN_IMPROVEMENT = 1e-6
_WRAPAROUND_TOLERANCE = 1e-11


def _stable_coefficients(pacf: np.ndarray) -> np.ndarray:
    """Map partial autocorrelations between -1 and 1 to a lag polynomial without explosive roots (Monahan, 1984)."""
    coefficients = pacf.copy()
    for k in range(1, pacf.shape[-1]):
        coefficients[..., :k] -= pacf[..., k : k + 1] * coefficients[..., k - 1 :: -1]
    return coefficients


class _ArmaResiduals:
    """Computes the residuals of one series, and their Jacobian, from unconstrained parameters.

    Each parameter row holds the AR, MA, seasonal AR and seasonal MA parameters, then the regression weights.
    """

    def __init__(
        self,
        values: np.ndarray,
        regressors: np.ndarray,
        max_orders: np.ndarray,
        period: int,
    ):
        self.months = len(values)
        self.size = 64 * -(-3 * self.months // 64)
        radius = _WRAPAROUND_TOLERANCE ** (1 / self.size)
        self.damping = radius ** np.arange(self.months)
        self.values = np.fft.rfft(values * self.damping, self.size)
        self.regressors = np.fft.rfft(regressors * self.damping, self.size)
        lag_operator = radius * np.exp(
            -2j * np.pi * np.arange(self.size // 2 + 1) / self.size
        )
        self.lags = [
            stride * np.arange(1, max_order + 1)
            for max_order, stride in zip(max_orders, (1, 1, period, period))
        ]
        self.delays = [lag_operator ** lags[:, None] for lags in self.lags]
        self.ends = np.cumsum(max_orders)

    def _in_time(self, spectrum: np.ndarray) -> np.ndarray:
        return np.fft.irfft(spectrum, self.size)[..., : self.months] / self.damping

    def __call__(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        *arma_params, weights = np.split(params, self.ends, axis=1)
        pacfs = [np.tanh(block) for block in arma_params]
        coefficients = [_stable_coefficients(block) for block in pacfs]
        polynomials = [
            1 - block @ delays for block, delays in zip(coefficients, self.delays)
        ]
        transfer_function = (
            polynomials[0] * polynomials[2] / (polynomials[1] * polynomials[3])
        )
        residual_spectrum = (
            self.values - weights @ self.regressors
        ) * transfer_function
        jacobian_blocks = []
        for sign, lags, pacf, poly_coefs, polynomial in zip(
            (-1, 1, -1, 1), self.lags, pacfs, coefficients, polynomials
        ):
            if len(lags):
                response = np.pad(
                    self._in_time(sign * residual_spectrum / polynomial),
                    ((0, 0), (lags[-1], 0)),
                )
                lagged_responses = np.stack(
                    [response[:, lags[-1] - lag : -lag] for lag in lags], axis=1
                )
                # The coefficients are linear in each PACF value, so a unit finite difference is the exact derivative.
                coef_jacobian = (
                    _stable_coefficients(pacf[:, None] + np.eye(len(lags)))
                    - poly_coefs[:, None]
                )
                jacobian_blocks.append(
                    (1 - pacf**2)[..., None] * coef_jacobian @ lagged_responses
                )
        jacobian_blocks.append(
            -self._in_time(transfer_function[:, None] * self.regressors)
        )
        return self._in_time(residual_spectrum), np.concatenate(jacobian_blocks, axis=1)


def _minimize(
    residual_fn: _ArmaResiduals, params: np.ndarray, free_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Levenberg-Marquardt on each row of ``params``, updating only the entries selected by ``free_mask``."""
    residuals, jacobian = residual_fn(params)
    rss = np.square(residuals).sum(1)
    damping = np.full(len(params), 0.1)
    active = np.arange(len(params))
    for _ in range(_MAX_ITERATIONS):
        free_jacobian = jacobian[active] * free_mask[active, :, None]
        ridge = (damping[active] * rss[active] + 1e-12)[:, None, None] * np.eye(
            params.shape[1]
        )
        step = np.linalg.solve(
            free_jacobian @ free_jacobian.swapaxes(1, 2) + ridge,
            free_jacobian @ residuals[active, :, None],
        )
        trial_params = params[active] - step[..., 0]
        trial_residuals, trial_jacobian = residual_fn(trial_params)
        rss_reduction = rss[active] - np.square(trial_residuals).sum(1)
        is_improved = rss_reduction > 0
        improved_rows = active[rss_reduction > 0]
        params[improved_rows] = trial_params[is_improved]
        residuals[improved_rows], jacobian[improved_rows] = (
            trial_residuals[is_improved],
            trial_jacobian[is_improved],
        )
        rss[improved_rows] -= rss_reduction[is_improved]
        damping[active] *= np.where(is_improved, 1 / 3, 5)
        active = active[~(np.abs(rss_reduction) <= _MIN_IMPROVEMENT * rss[active])]
        if not len(active):
            break
    return params, residuals


def fit_orders(
    values: np.ndarray, regressors: np.ndarray, orders: np.ndarray, period: int
) -> list[dict | None]:
    """Fit a regression with ARMA errors for each row of ``orders``, returning None for each failed fit.

    A fit holds the coefficient arrays ``ar``, ``ma``, ``seasonal_ar``, ``seasonal_ma`` and
    ``regression``, and the ``residuals``. ``regressors`` has one row per regressor.
    """
    scale = np.sqrt(np.mean(values**2))
    regressor_scales = np.sqrt(np.mean(regressors**2, axis=1))
    if not (np.isfinite(scale) and scale > 0 and np.isfinite(regressor_scales).all()):
        return [None] * len(orders)
    regressor_scales[regressor_scales == 0] = 1
    values, regressors, max_orders = (
        values / scale,
        regressors / regressor_scales[:, None],
        orders.max(0),
    )
    residual_fn = _ArmaResiduals(values, regressors, max_orders, period)
    free_mask = [
        np.arange(max_order) < orders[:, [index]]
        for index, max_order in enumerate(max_orders)
    ]
    free_mask = np.hstack([*free_mask, np.ones((len(orders), len(regressors)), bool)])
    initial_params = np.zeros(free_mask.shape)
    try:
        initial_params[:, max_orders.sum() :] = np.linalg.lstsq(regressors.T, values)[0]
        params_by_order, residuals_by_order = _minimize(
            residual_fn, initial_params, free_mask
        )
    except np.linalg.LinAlgError:
        return [None] * len(orders)

    def build_fit_result(
        order: np.ndarray, params: np.ndarray, residuals: np.ndarray
    ) -> dict | None:
        if (
            len(values) <= order.sum() + len(regressors)
            or not 1e-18 < np.mean(residuals**2) < np.inf
        ):
            return None
        *arma_params, weights = np.split(params, residual_fn.ends)
        ar, ma, seasonal_ar, seasonal_ma = (
            _stable_coefficients(np.tanh(block[:n]))
            for block, n in zip(arma_params, order)
        )
        fit = {
            "ar": ar,
            "ma": -ma,
            "seasonal_ar": seasonal_ar,
            "seasonal_ma": -seasonal_ma,
        }
        return fit | {
            "regression": weights * scale / regressor_scales,
            "residuals": residuals * scale,
        }

    return [
        build_fit_result(*fit)
        for fit in zip(orders, params_by_order, residuals_by_order)
    ]
