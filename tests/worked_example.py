"""Textbook supplier-part-project test data (37 rows), small enough to compute expected results by hand."""

from tallyard.model.tables import PARTS, PROJECTS, SHIPMENTS, SUPPLIERS

TABLES = {
    SUPPLIERS: [
        (1, "S1", "精益", 20, "天津"),
        (2, "S2", "盛锡", 10, "北京"),
        (3, "S3", "东方红", 30, "北京"),
        (4, "S4", "丰泰盛", 20, "天津"),
        (5, "S5", "为民", 30, "上海"),
    ],
    PARTS: [
        (1, "P1", "螺母", "红", 12),
        (2, "P2", "螺栓", "绿", 17),
        (3, "P3", "螺丝刀", "蓝", 14),
        (4, "P4", "螺丝刀", "红", 14),
        (5, "P5", "凸轮", "蓝", 40),
        (6, "P6", "齿轮", "红", 30),
    ],
    PROJECTS: [
        (1, "J1", "三建", "北京"),
        (2, "J2", "一汽", "长春"),
        (3, "J3", "弹簧厂", "天津"),
        (4, "J4", "造船厂", "天津"),
        (5, "J5", "机车厂", "唐山"),
        (6, "J6", "无线电厂", "常州"),
        (7, "J7", "半导体厂", "南京"),
    ],
    SHIPMENTS: [
        (1, "S1", "P1", "J1", 200),
        (2, "S1", "P1", "J3", 100),
        (3, "S1", "P1", "J4", 700),
        (4, "S1", "P2", "J2", 100),
        (5, "S2", "P3", "J1", 400),
        (6, "S2", "P3", "J2", 200),
        (7, "S2", "P3", "J4", 500),
        (8, "S2", "P3", "J5", 400),
        (9, "S2", "P5", "J1", 400),
        (10, "S2", "P5", "J2", 100),
        (11, "S3", "P1", "J1", 200),
        (12, "S3", "P3", "J1", 200),
        (13, "S4", "P5", "J1", 100),
        (14, "S4", "P6", "J3", 300),
        (15, "S4", "P6", "J4", 200),
        (16, "S5", "P2", "J4", 100),
        (17, "S5", "P3", "J1", 200),
        (18, "S5", "P6", "J2", 200),
        (19, "S5", "P6", "J4", 500),
    ],
}
