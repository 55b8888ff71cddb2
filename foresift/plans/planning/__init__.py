"""Investment planning: project portfolio selection and department ranking by digital maturity."""
