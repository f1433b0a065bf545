-- Segment lifts with BH q-values, raw and corrected significance at the experiment's alpha.
WITH s AS {{segment_lift}},
q AS {{bh_qvalues}}
SELECT s.experiment_id, s.segment, s.treatment - s.control AS lift, s.p_value, q.q_value,
       s.p_value < e.alpha AS sig_raw, q.q_value < e.alpha AS sig_bh,
       CAST(row_number() OVER (PARTITION BY s.experiment_id ORDER BY s.treatment - s.control DESC, s.segment) AS INTEGER)
         AS rank_by_lift
FROM s JOIN q USING (experiment_id, segment) JOIN experiments e ON e.experiment_id = s.experiment_id
