-- A CSV round trip returns the RFM table unchanged.
SELECT * FROM {{rfm_scores}}
