SELECT station, yy, n_values, avg_prcp FROM ${yearly_means}
