"""MLlib pipeline stages for feature selection and scaling, and adapters for custom regressors."""
