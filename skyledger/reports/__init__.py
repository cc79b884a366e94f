"""SQL reporting on the star schema: the ten standard reports, custom report folders and ad-hoc queries."""
