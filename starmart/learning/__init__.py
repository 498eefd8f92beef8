"""Statistical models of prices, demand and dealers, fitted on the full sales dataset."""
