"""Budget variance analysis for IT projects and next-year spending forecasts per company."""
